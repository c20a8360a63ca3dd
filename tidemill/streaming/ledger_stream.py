"""Cancellation matching while ledger postings stream in ascending ID.

A posting's pair depends only on lower IDs of its order and magnitude, so every pair is final once emitted. Spark's state store keeps,
for each order and magnitude, the postings that no cancellation has claimed yet, eight bytes each, and the last ID. Orders and magnitudes
share state rows by hash, so that Python is called once for many of them. A micro-batch touches only the state rows it has postings of and
reads no earlier posting or pair. Its pairs are written under its batch id, so a replayed batch, which starts from the same state,
overwrites them with the same rows. Arrival must follow ID order, as the ledger's load order does; within a micro-batch any order will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemill.plans.ledger import magnitude_key
from tidemill.session import scratch_path
from tidemill.sources.tables import lake_stream
from tidemill.streaming.common import read_log, run_available, sub, write_batch

KEYS = ["PRODORDER", "magnitude"]
# Saved progress depends on this number: more rows make a small batch read less, fewer make a large one call Python less often.
STATE_ROWS = 1 << 14
PAIR_SCHEMA = "prodorder string, minus_id long, plus_id long"
STATE_SCHEMA = "queues binary"
QUEUES = pa.schema({"order": pa.string(), "magnitude": pa.string(), "last_id": pa.int64(), "unclaimed": pa.binary()})


def claim_postings(ids: np.ndarray, signs: np.ndarray, unclaimed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Let each cancellation claim the oldest posting before it that is still unclaimed.

    ``ids`` are in ascending order and later than ``unclaimed``. Returns the cancellations, what each claims (-1 for nothing) and
    what stays unclaimed.
    """
    postings = np.concatenate([unclaimed, ids[signs > 0]])
    # Postings that came before each cancellation, and cancellations before it that found one.
    known = len(unclaimed) + np.cumsum(signs > 0)[signs < 0]
    claimed, taken = np.full(len(known), -1, dtype=np.int64), 0
    for i, n in enumerate(known.tolist()):
        if taken < n:
            claimed[i] = postings[taken]
            taken += 1
    return ids[signs < 0], claimed, postings[taken:]


def _load_queues(saved: bytes) -> dict[tuple, tuple[int, bytes]]:
    """Last ID and unclaimed postings by order and magnitude."""
    orders, magnitudes, last_ids, unclaimed = (c.to_pylist() for c in pa.ipc.open_stream(saved).read_all().columns)
    return dict(zip(zip(orders, magnitudes), zip(last_ids, unclaimed)))


def _save_queues(queues: dict[tuple, tuple[int, bytes]]) -> bytes:
    rows = [(*key, *queue) for key, queue in queues.items()]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, QUEUES) as out:
        out.write_batch(pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), QUEUES)], schema=QUEUES))
    return sink.getvalue().to_pybytes()


def _match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches)).sort_values("ID")
    postings: dict[tuple, tuple[list, list]] = {}
    for order, magnitude, posting, sign in zip(*(rows[c].tolist() for c in (*KEYS, "ID", "sign"))):
        ids, signs = postings.setdefault((order, magnitude), ([], []))
        ids.append(posting)
        signs.append(sign)
    queues = _load_queues(state.get[0]) if state.exists else {}
    pairs = []
    for (order, magnitude), (ids, signs) in postings.items():
        last, unclaimed = queues.get((order, magnitude), (None, b""))
        if last is not None and ids[0] <= last:
            raise ValueError(f"ledger posting {ids[0]} arrived after posting {last}; postings must arrive in ascending ID")
        minus, plus, rest = claim_postings(np.array(ids, dtype=np.int64), np.array(signs), np.frombuffer(unclaimed, dtype=np.int64))
        queues[order, magnitude] = ids[-1], rest.tobytes()
        pairs += [(order, m, p if p >= 0 else None) for m, p in zip(minus.tolist(), plus.tolist())]
    state.update((_save_queues(queues),))
    if pairs:
        orders, minus, plus = zip(*pairs)
        yield pd.DataFrame({"prodorder": orders, "minus_id": minus, "plus_id": pd.array(plus, dtype="Int64")})


def start_ledger_stream(ledger_stream: DataFrame, work_dir: str, interval: str | None = None) -> str:
    """Process the available postings; returns the folder of emitted pairs."""
    pair_log = sub(work_dir, "pairs")
    postings = ledger_stream.where(F.col("QUANTITY").isNotNull() & (F.col("QUANTITY") != 0)).select(
        "ID", "PRODORDER", magnitude_key(F.col("QUANTITY")).alias("magnitude"), F.when(F.col("QUANTITY") > 0, 1).otherwise(-1).alias("sign")
    )
    dealt = postings.withColumn("state_row", F.pmod(F.xxhash64(*KEYS), F.lit(STATE_ROWS)))
    pairs = dealt.groupBy("state_row").applyInPandasWithState(_match, PAIR_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, pair_log, batch_id)

    run_available(pairs.writeStream.outputMode("append").foreachBatch(append), sub(work_dir, "checkpoint"), interval=interval)
    return pair_log


def read_pairs(spark: SparkSession, pairs_dir: str) -> DataFrame:
    """All pairs emitted so far (one folder per committed batch)."""
    return read_log(spark, pairs_dir, PAIR_SCHEMA).drop("batch_id")


def match_cancellations_stream(ledger_stream: DataFrame, work_dir: str) -> DataFrame:
    return read_pairs(ledger_stream.sparkSession, start_ledger_stream(ledger_stream, work_dir))


def match_cancellations_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return match_cancellations_stream(lake_stream(spark, root, "prod_ledger", bytes_per_trigger=None), scratch_path(spark, "match_cancellations_stream"))
