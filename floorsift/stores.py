"""Configure storage access for tasks with the same settings as Spark's readers and writers.

Python tasks cannot use the Hadoop API, so they access storage through Arrow. Endpoints and
credentials are translated from the session's Hadoop settings, so they are configured in one place.
"""

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import quote, unquote, urlsplit

import pyarrow.fs

# Returns the first non-empty value among the given Hadoop config keys.
ConfigLookup = Callable[..., str | None]

S3_SCHEMES = ("s3", "s3a", "s3n")
AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")
OBJECT_STORE_SCHEMES = (*S3_SCHEMES, *AZURE_SCHEMES, "gs")

# Hadoop config key suffixes mapped to Arrow option names, for each storage backend.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "assumed.role.external.id": "external_id",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_GCS_SETTINGS = {
    "project.id": "project_id",
    "auth.impersonation.service.account": "target_service_account",
}
_AZURE_SETTINGS = {
    "account.key": "account_key",
    "sas.fixed.token": "sas_token",
    "account.oauth2.client.id": "client_id",
    "account.oauth2.client.secret": "client_secret",
}


@dataclass(frozen=True)
class FolderConfig:
    """A folder's URI and the session's storage settings that tasks need to open it."""

    uri: str
    settings: Mapping[str, object] = field(default_factory=dict, repr=False)

    @property
    def scheme(self) -> str:
        return urlsplit(self.uri).scheme

    def open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        parts = urlsplit(self.uri)
        path = unquote(parts.path).rstrip("/")
        if parts.scheme in S3_SCHEMES:
            return pyarrow.fs.S3FileSystem(**self.settings), parts.netloc + path
        if parts.scheme == "gs":
            return pyarrow.fs.GcsFileSystem(**self.settings), parts.netloc + path
        if parts.scheme in AZURE_SCHEMES:
            return pyarrow.fs.AzureFileSystem(**self.settings), parts.username + path
        if parts.scheme == "hdfs":
            host = f"hdfs://{parts.netloc}"
            return (
                pyarrow.fs.HadoopFileSystem(host, 0, extra_conf=dict(self.settings)),
                path,
            )
        file_system, path = pyarrow.fs.FileSystem.from_uri(
            quote(self.uri, string.punctuation)
        )
        return file_system, path.rstrip("/")


def build_object_store_config(uri: str, lookup: ConfigLookup) -> FolderConfig:
    """Build the config for a folder whose URI uses one of the ``OBJECT_STORE_SCHEMES``."""
    parts = urlsplit(uri)
    if parts.scheme in S3_SCHEMES:
        settings = _s3_settings(parts.netloc, lookup)
    elif parts.scheme in AZURE_SCHEMES:
        settings = _azure_settings(parts.hostname, lookup)
    else:
        settings = _gcs_settings(lookup)
    return FolderConfig(
        uri, {option: value for option, value in settings.items() if value}
    )


def _s3_settings(bucket: str, lookup: ConfigLookup) -> dict[str, object]:
    def get_setting(name: str) -> str | None:
        return lookup(f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")

    settings = {option: get_setting(name) for name, option in _S3_SETTINGS.items()}
    if get_setting("connection.ssl.enabled") == "false":
        settings["scheme"] = "http"
    first_provider = (get_setting("aws.credentials.provider") or "").partition(",")[0]
    if first_provider.strip().endswith("AnonymousAWSCredentialsProvider"):
        settings |= dict.fromkeys(
            ("access_key", "secret_key", "session_token", "role_arn")
        )
        settings["anonymous"] = True
    if host := get_setting("proxy.host"):
        ssl_enabled = get_setting("proxy.ssl.enabled") == "true"
        settings["proxy_options"] = {
            "scheme": "https" if ssl_enabled else "http",
            "host": host,
            "port": int(get_setting("proxy.port") or (443 if ssl_enabled else 80)),
            "username": get_setting("proxy.username") or "",
            "password": get_setting("proxy.password") or "",
        }
    return settings


def _gcs_settings(lookup: ConfigLookup) -> dict[str, object]:
    endpoint = urlsplit(lookup("fs.gs.storage.root.url") or "")
    return {
        option: lookup(f"fs.gs.{name}") for name, option in _GCS_SETTINGS.items()
    } | {
        "scheme": endpoint.scheme,
        "endpoint_override": endpoint.netloc,
        "anonymous": lookup("fs.gs.auth.type") == "UNAUTHENTICATED",
    }


def _azure_settings(host: str, lookup: ConfigLookup) -> dict[str, object]:
    def get_setting(name: str) -> str | None:
        return lookup(f"fs.azure.{name}.{host}", f"fs.azure.{name}")

    account, _, domain = host.split(".", 2)
    token_path = urlsplit(get_setting("account.oauth2.client.endpoint") or "").path
    return {option: get_setting(name) for name, option in _AZURE_SETTINGS.items()} | {
        "account_name": account,
        "blob_storage_authority": f".blob.{domain}",
        "dfs_storage_authority": f".dfs.{domain}",
        "tenant_id": token_path.strip("/").partition("/")[0],
    }
