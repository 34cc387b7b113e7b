"""Connection options with secrets resolved from a Hadoop credential store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from lakepost.errors import OptionError


@dataclass(frozen=True)
class Connection:
    """Plaintext ``options``, plus ``secrets`` that map other option names to credential aliases.

    Aliases are looked up in ``credential_store``, or in the cluster's provider if it is not set.
    Secret values are fetched on demand and never cached.
    """

    options: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)
    credential_store: str | None = None

    def resolve(self, spark: SparkSession) -> dict[str, str]:
        """Return the options merged with the resolved secrets."""
        conf_class = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")
        hadoop_conf = conf_class(spark._jsc.hadoopConfiguration())
        if self.credential_store:
            hadoop_conf.set(
                "hadoop.security.credential.provider.path", self.credential_store
            )
        options = dict(self.options)
        for option, alias in self.secrets.items():
            secret = hadoop_conf.getPasswordFromCredentialProviders(alias)
            if secret is None:
                raise OptionError(f"the credential store has no alias {alias!r}")
            options[option] = "".join(secret)
        return options
