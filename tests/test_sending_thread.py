"""The thread on which a task hands its files to the receiver."""

import threading

from tillbook.sinks import delivery


def test_files_share_a_thread_until_a_send_hangs(tmp_path):
    (file := tmp_path / "day.csv").write_text("header")
    threads, released = [], threading.Event()

    def receiver(upload):
        threads.append(threading.current_thread())
        if len(threads) == 3:
            released.wait(30)
            return 500
        return 200

    # The address is made up for the test.
    form = {
        "api_url": "https://receiver.invalid/in",
        "form_field": "file",
        "file_name": "day.csv",
    }
    day = {
        "device_id": "a",
        "path": f"file:{file}",
        "n_rows": 0,
        "api_key": None,
        **form,
    }
    queue = iter([{**day, "timeout_seconds": 2}] * 5)
    attempts = list(delivery._send_partition(queue, receiver, f"file:{tmp_path}/runs"))
    released.set()

    assert [attempt.get("http_status") for attempt in attempts] == [
        200,
        200,
        None,
        200,
        200,
    ]
    assert attempts[2]["error"] == "no answer within 2 s"
    assert [threads.index(thread) for thread in threads] == [0, 0, 0, 3, 3]
    for thread in threads:
        thread.join(10)
        assert not thread.is_alive()
