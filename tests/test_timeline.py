"""Check trailing windows against a brute-force pairwise reference, using data that spans many time buckets."""

import random
from collections import Counter

from ledgerhound.operators.ledger import parse_transfers
from ledgerhound.operators.timeline import count_pass_through, rolling_activity
from tests.support import make_transfer


def test_rolling_activity(table):
    rng = random.Random(3)
    rows = [
        (*rng.choices("abcd", k=2), rng.randint(1, 9), rng.randint(-120, 120))
        for _ in range(600)
    ]
    expected = []
    for acct, day in {(party, day) for *parties, _, day in rows for party in parties}:
        window_rows = [row for row in rows if day - 2 <= row[3] <= day]
        sent, received = (
            [row for row in window_rows if row[acct_idx] == acct] for acct_idx in (0, 1)
        )
        volumes = [
            metric
            for side in (sent, received)
            for metric in (len(side), sum(row[2] for row in side))
        ]
        expected.append((acct, day, *volumes, len({row[0] for row in received})))
    ledger = table([make_transfer(*map(str, row)) for row in rows])
    assert sorted(
        rolling_activity(parse_transfers(ledger), days=3).collect()
    ) == sorted(expected)


def test_pass_through(table):
    rng = random.Random(4)
    rows = [
        (*rng.sample("abcd", 2), 1_800 * rng.randint(-400, 400) + rng.randint(0, 1))
        for _ in range(700)
    ]

    def make_transfer_at(sender, receiver, timestamp):
        day, second = divmod(timestamp, 86_400)
        return make_transfer(
            sender,
            receiver,
            "2.5",
            str(day),
            f"{second // 3600}{second // 60 % 60:02}{second % 60:02}",
        )

    sends = Counter(sender for sender, _, _ in rows)
    rapid_sends = Counter(
        sender
        for sender, _, out_ts in rows
        if any(to == sender and 0 <= out_ts - in_ts <= 3_600 for _, to, in_ts in rows)
    )
    result_df = count_pass_through(
        parse_transfers(table([make_transfer_at(*row) for row in rows]))
    )
    assert sorted(result_df.collect()) == [
        (acct, sends[acct], rapid_sends[acct], 2.5 * rapid_sends[acct])
        for acct in "abcd"
    ]
