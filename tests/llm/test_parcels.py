import numpy as np
import pytest

from tests.support import assert_rows_equal
from tillscope.llm.parcels import (
    MessageType,
    send_messages,
    receive_messages,
    sum_tallies,
)


@pytest.mark.parametrize("records", [0, 7, 5000], ids=["none", "plain", "compressed"])
def test_records_of_any_integer_width_reach_targets_in_sender_order(spark, records):
    message_type = MessageType("numbers", ("place", "value"))
    scales = [1, -1, 70_000, 2**50]

    def send(batches):
        for sender in (
            n for batch in batches for n in reversed(batch["id"].to_pylist())
        ):
            positions = np.arange(records)
            yield message_type.send(
                positions // 2000,
                sender,
                positions,
                positions * scales[sender],
                tally=[1],
            )

    def receive(target, inbox):
        positions, values = message_type.read(inbox)
        senders = message_type.senders(inbox)
        assert (np.diff(senders) >= 0).all()
        yield [target] * len(positions), senders, positions, values

    messages = send_messages(spark.range(0, len(scales), 1, 2), send)
    expected = [
        (pos // 2000, n, pos, pos * scales[n])
        for n in range(4)
        for pos in range(records)
    ]
    assert_rows_equal(
        receive_messages(
            receive, "target long, sender long, place long, value long", messages
        ),
        expected,
    )
    assert sum_tallies(messages, 1) == [len(scales) * -(-records // 2000)]
