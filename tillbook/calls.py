"""Calling other systems from a task: with a time limit, and without logging secrets."""

import threading
from collections.abc import Callable
from contextlib import closing
from functools import partial
from queue import Empty, SimpleQueue
from typing import Any


class TimeoutExecutor:
    """Makes calls on a thread that can be abandoned, as a function may ignore its own timeout.

    The thread serves one call after another. Only a call that takes too long costs a new one.
    """

    def __init__(self) -> None:
        self._queues: tuple[SimpleQueue, SimpleQueue] | None = None

    def within(self, seconds: float, function: Callable, *arguments: Any) -> Any:
        """The function's result or exception, or a ``TimeoutError``."""
        if self._queues is None:
            queues = SimpleQueue(), SimpleQueue()
            threading.Thread(target=_run_worker, args=queues, daemon=True).start()
            self._queues = queues
        calls, answers = self._queues
        calls.put(partial(function, *arguments))
        try:
            result, error = answers.get(
                timeout=min(max(0, seconds), threading.TIMEOUT_MAX)
            )
        except Empty:
            self.close()
            raise TimeoutError(f"no answer within {seconds:g} s") from None
        if error is not None:
            raise error
        return result

    def close(self) -> None:
        """Let the thread end once its current call has, without waiting for that."""
        if self._queues is not None:
            self._queues[0].put(None)
            self._queues = None


def _run_worker(calls: SimpleQueue, answers: SimpleQueue) -> None:
    for call in iter(calls.get, None):
        try:
            answers.put((call(), None))
        except BaseException as error:
            answers.put((None, error))


def within(seconds: float, function: Callable, *arguments: Any) -> Any:
    """A single call by a ``Caller`` of its own."""
    with closing(TimeoutExecutor()) as caller:
        return caller.within(seconds, function, *arguments)


def format_redacted_error(error: Exception, secret: str | None) -> str:
    """What to log about an error, with every word of the secret blanked out."""
    text = str(error) or type(error).__name__
    for word in (secret or "").split():
        text = text.replace(word, "***")
    return text
