"""Connection settings for an S3-compatible object store."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ObjectStore:
    """Endpoint and credentials. Uses the default AWS provider chain if no keys are set."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    @property
    def uses_tls(self) -> bool:
        return not self.endpoint.startswith("http://")

    def hadoop_options(self) -> dict[str, str]:
        """Return the Hadoop options for Spark's `s3a://` connector."""
        options = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.uses_tls).lower(),
        }
        return {name: value for name, value in options.items() if value is not None}

    def arrow_options(self) -> dict[str, object]:
        """Return kwargs for `pyarrow.fs.S3FileSystem`, which tasks use to list and copy files."""
        return {
            "endpoint_override": self.endpoint,
            "access_key": self.access_key,
            "secret_key": self.secret_key,
            "force_virtual_addressing": not self.path_style,
            "scheme": "https" if self.uses_tls else "http",
        }
