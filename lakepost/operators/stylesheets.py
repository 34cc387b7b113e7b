"""Transform XML messages with a user-supplied XSLT stylesheet in the executor JVMs.

The JDK's processor supports XSLT 1.0; a newer JAXP processor on the classpath takes precedence.
Stylesheets run in secure processing mode, so they cannot read files or call Java.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, ltrim, reflect, try_reflect, when

from lakepost.errors import OptionError
from lakepost.jvm import register_java_class
from lakepost.operators.xml_decoding import with_body_text

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def transform(messages_df: DataFrame, stylesheet: str) -> DataFrame:
    """Apply the stylesheet to each message, adding ``payload`` and ``status`` columns.

    ``status`` explains a null payload: it is the charset decoding status, or ``refused`` if the XML
    is malformed or the stylesheet terminates on it. A stylesheet that fails to compile raises
    ``OptionError`` before any message is read.
    """
    spark = messages_df.sparkSession
    xslt_col = lit(stylesheet)
    processor = register_java_class(spark, __package__, "Stylesheet")
    compile_check = reflect(processor, lit("check"), xslt_col)
    try:
        spark.range(1, numPartitions=1).select(compile_check).first()
    except Py4JJavaError as error:
        raise OptionError("the stylesheet does not compile") from error

    text = ltrim("body_text", lit(_BYTE_ORDER_MARK))
    is_decoded = col("status") == "ok"
    payload = when(is_decoded, try_reflect(processor, lit("apply"), xslt_col, text))
    status = when(is_decoded & col("payload").isNull(), "refused").otherwise(
        col("status")
    )
    transformed_df = with_body_text(messages_df).withColumn("payload", payload)
    return transformed_df.withColumn("status", status).drop("body_text")
