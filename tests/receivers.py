"""Mock upload receivers that run on Spark executors and record requests to files."""

import json
import uuid
from pathlib import Path


def recording_receiver(folder: Path, respond=lambda upload: 200):
    """Create a receiver that records each upload and returns the HTTP status from ``respond``."""
    folder.mkdir(exist_ok=True)

    def receive(upload) -> int:
        post = {
            "url": upload.url,
            "headers": upload.headers,
            "form": [upload.form_field, upload.file_name, upload.content_type],
            "text": b"".join(upload.chunks()).decode(),
        }
        (folder / uuid.uuid4().hex).write_text(json.dumps(post))
        return respond(upload)

    return receive


def read_recorded_posts(folder: Path) -> list[dict]:
    """Return the recorded POST requests, sorted by device ID and body."""
    posts = (json.loads(path.read_text()) for path in folder.iterdir())
    return sorted(
        posts, key=lambda post: (post["headers"]["X-DEVICE-ID"], post["text"])
    )
