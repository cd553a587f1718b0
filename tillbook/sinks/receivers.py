"""Receivers: callables that take an ``Upload`` on an executor and return an HTTP status."""

import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from itertools import chain

# Request format expected by the receiving service.
DEVICE_HEADER = "X-DEVICE-ID"
KEY_HEADER = "X-API-KEY"
FORM_FIELD = "file"
FILE_NAME = "results.csv"
CONTENT_TYPE = "text/csv"
TIMEOUT_SECONDS = 120

# Percent-encode characters that would terminate a quoted name in a multipart header.
_FORM_NAME_ESCAPES = str.maketrans({'"': "%22", "\r": "%0D", "\n": "%0A"})


@dataclass(frozen=True)
class Upload:
    """A file upload request. ``chunks()`` streams the bytes without loading the whole file."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    n_bytes: int
    chunks: Callable[[], Iterator[bytes]]
    form_field: str = FORM_FIELD
    file_name: str = FILE_NAME
    content_type: str = CONTENT_TYPE
    timeout_seconds: float = TIMEOUT_SECONDS


Receiver = Callable[[Upload], int]


def http_receiver(upload: Upload) -> int:
    """Stream the file to its URL as a multipart POST.

    URLs come from the tills' settings, so only HTTP and HTTPS are allowed. Redirects are not
    followed, to avoid leaking the API key; their status code is returned instead.
    """
    opener = urllib.request.OpenerDirector()
    opener.add_handler(urllib.request.ProxyHandler())
    opener.add_handler(urllib.request.HTTPHandler())
    opener.add_handler(urllib.request.HTTPSHandler())
    opener.add_handler(urllib.request.UnknownHandler())
    with opener.open(
        _build_multipart_request(upload), timeout=upload.timeout_seconds
    ) as response:
        return response.status


def _build_multipart_request(upload: Upload) -> urllib.request.Request:
    boundary = uuid.uuid4().hex
    body_prefix = (
        f"--{boundary}\r\n"
        f'Content-Disposition: form-data; name="{upload.form_field.translate(_FORM_NAME_ESCAPES)}"; '
        f'filename="{upload.file_name.translate(_FORM_NAME_ESCAPES)}"\r\n'
        f"Content-Type: {upload.content_type}\r\n\r\n"
    ).encode()
    body_suffix = f"\r\n--{boundary}--\r\n".encode()
    headers = {
        **upload.headers,
        "Content-Type": f"multipart/form-data; boundary={boundary}",
        "Content-Length": str(len(body_prefix) + upload.n_bytes + len(body_suffix)),
    }
    body = chain([body_prefix], upload.chunks(), [body_suffix])
    return urllib.request.Request(upload.url, body, headers, method="POST")


@dataclass(frozen=True)
class DryRunReceiver:
    """Simulates an upload: reads the whole file and returns a status without an HTTP request."""

    require_key: bool = False

    def __call__(self, upload: Upload) -> int:
        if self.require_key and KEY_HEADER not in upload.headers:
            return HTTPStatus.UNAUTHORIZED
        is_complete = sum(map(len, upload.chunks())) == upload.n_bytes
        return HTTPStatus.OK if is_complete else HTTPStatus.BAD_REQUEST
