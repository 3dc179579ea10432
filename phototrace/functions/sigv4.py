"""Signature Version 4 query-string presigning of GET requests (no network calls).

The signing key is derived once per day, region and service on the driver and
shipped to executors inside the task closure; it never appears in a query plan or a
log line.
"""

from __future__ import annotations

import hashlib
import hmac
from datetime import datetime, timezone
from urllib.parse import quote

ALGORITHM = "AWS4-HMAC-SHA256"


def _hmac(key: bytes, msg: str) -> bytes:
    return hmac.new(key, msg.encode("utf-8"), hashlib.sha256).digest()


def signing_key(secret_key: str, date_stamp: str, region: str, service: str = "s3") -> bytes:
    k = _hmac(("AWS4" + secret_key).encode("utf-8"), date_stamp)
    k = _hmac(k, region)
    k = _hmac(k, service)
    return _hmac(k, "aws4_request")


def encode_path(key: str) -> str:
    """Percent-encode a key's UTF-8 bytes except RFC 3986 unreserved characters and ``/``."""
    return quote(key, safe="/~")


def amz_date(when: datetime) -> tuple[str, str]:
    when = when.astimezone(timezone.utc)
    return when.strftime("%Y%m%dT%H%M%SZ"), when.strftime("%Y%m%d")


class Presigner:
    """Presign GET URLs for one endpoint, credential and signing time."""

    def __init__(self, endpoint: str, region: str, access_key: str, secret_key: str, when: datetime, expires: int):
        self.endpoint = endpoint.rstrip("/")
        self.host = self.endpoint.split("://", 1)[-1].split("/", 1)[0]
        self.base_path = self.endpoint.split("://", 1)[-1][len(self.host):]
        self.region = region
        self.stamp, self.date = amz_date(when)
        self.scope = f"{self.date}/{region}/s3/aws4_request"
        self.expires = int(expires)
        self._key = signing_key(secret_key, self.date, region)
        credential = quote(f"{access_key}/{self.scope}", safe="~")
        self._query = (
            f"X-Amz-Algorithm={ALGORITHM}&X-Amz-Credential={credential}&X-Amz-Date={self.stamp}"
            f"&X-Amz-Expires={self.expires}&X-Amz-SignedHeaders=host"
        )

    def __repr__(self) -> str:
        return f"Presigner(host={self.host!r}, region={self.region!r}, date={self.stamp!r})"

    def url(self, key: str) -> str:
        path = self.base_path + "/" + encode_path(key)
        canonical = "\n".join(["GET", path, self._query, f"host:{self.host}", "", "host", "UNSIGNED-PAYLOAD"])
        to_sign = "\n".join([ALGORITHM, self.stamp, self.scope, hashlib.sha256(canonical.encode("utf-8")).hexdigest()])
        signature = hmac.new(self._key, to_sign.encode("utf-8"), hashlib.sha256).hexdigest()
        return f"{self.endpoint}{'/' + encode_path(key)}?{self._query}&X-Amz-Signature={signature}"
