"""Make the library's two Java helper classes callable from Spark SQL expressions."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib import resources
from weakref import WeakKeyDictionary

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from lakepost.files import Location
from lakepost.workspace import make_unique_path

_registered_classes: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_registration_lock = threading.Lock()


def register_java_class(spark: SparkSession, package: str, class_name: str) -> Column:
    """Register a Java class from its source in ``package`` and return its name for ``reflect``.

    On first use, the class is compiled with Spark's Janino compiler and shipped to the executors.
    """
    qualified_name = f"lakepost.{class_name}"
    with _registration_lock:
        if class_name not in _registered_classes.setdefault(spark, set()):
            compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
            compiler.cook(
                resources.files(package).joinpath(f"{class_name}.java").read_text()
            )
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as jar:
                jar.writestr(
                    f"lakepost/{class_name}.class",
                    bytes(compiler.getBytecodes()[qualified_name]),
                )
            jar_path = f"{make_unique_path(spark, class_name.lower())}.jar"
            Location(spark, jar_path).publish(archive.getvalue())
            spark.sql(f'ADD JAR "{jar_path}"')
            _registered_classes[spark].add(class_name)
    # Spark only sets the context class loader on the thread that ran ADD JAR, so set it here too.
    class_loader = spark._jsparkSession.sharedState().jarClassLoader()
    getattr(spark._jvm, "java.lang.Thread").currentThread().setContextClassLoader(
        class_loader
    )
    return lit(qualified_name)
