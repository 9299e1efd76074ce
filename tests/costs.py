"""Measure the cost of a code block by call counts, which are more stable than timings."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from py4j.java_gateway import GatewayClient
from py4j.protocol import MEMORY_COMMAND_NAME


@contextmanager
def jvm_calls() -> Iterator[list[str]]:
    """Record the Py4J commands sent to the JVM, excluding those that only release an object."""
    calls = []
    original_send = GatewayClient.send_command

    def record_and_send(client, command, *args, **kwargs):
        if not command.startswith(MEMORY_COMMAND_NAME):
            calls.append(command)
        return original_send(client, command, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GatewayClient, "send_command", record_and_send)
        yield calls
