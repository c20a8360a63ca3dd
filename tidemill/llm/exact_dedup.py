"""Find equal texts by sorting a corpus on its content.

Rows are range-partitioned by splitters that Spark samples, and sorted inside each partition, so equal
texts lie next to each other and a scan compares every text in full with the one before it. The
identifier is the last part of the sort key: a text with very many copies is spread over several
partitions, in each of which it lies at an edge. The runs at the edges are few, two texts per
partition, and are put together in a second step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tidemill.llm.texts import column, read_corpus, settled

RUN_FIELDS = [
    StructField("_keep", LongType()), StructField("_n", LongType()), StructField("_kept", BooleanType()),
    StructField("_part", LongType()), StructField("_run", LongType()), StructField("_edge", StringType()),
]


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The group of every row among rows of equal text: (id, keep_id, group_size, kept, carried columns).

    ``keep`` names the row of a group that stays, the one with the ``smallest`` or ``largest``
    identifier, which must be an integer. ``normalise`` maps the text column to what is compared. A null
    text counts as empty. A row without identifier stays only if its whole group has none, and of rows
    repeated with the same identifier exactly one stays. An empty table gives an empty result.
    """
    rows = docs.select(column(id_col).cast("long").alias("_id"), _content(text_col, normalise),
                       column(id_col), *map(column, carry))
    found = _join_edges(settled(_runs(rows, keep, first_only=False)))
    return found.select(
        column(id_col), F.col("_keep").alias("keep_id"), F.col("_n").alias("group_size"), F.col("_kept").alias("kept"),
        *map(column, carry),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once; see ``exact_duplicates``."""
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    own = dict(zip(docs.columns, plain.columns, strict=True))
    rows = plain.select(F.col(own[id_col]).cast("long").alias("_id"), _content(own[text_col], normalise), *plain.columns)
    found = _join_edges(settled(_runs(rows, keep, first_only=True)))
    return found.where("_kept").select(*plain.columns).toDF(*docs.columns)


def _content(text_col: str, normalise: Callable[[Column], Column] | None) -> Column:
    text = column(text_col) if normalise is None else normalise(column(text_col))
    return F.coalesce(text, F.lit("")).alias("_content")


def _runs(rows: DataFrame, keep: str, first_only: bool) -> DataFrame:
    """Sort (_id, _content, payload) by content and describe the run of equal texts each row lies in.

    Adds the identifier that stays and the size within the partition, whether the row is the first of its
    run, the run's number, and for the first row of a run at a partition's edge its text. With
    ``first_only`` the other rows of a run are left out.
    """
    order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("_id")
    # The splitters go to the driver, so they hold the start of a text and a hash instead of all of it;
    # the sort and the comparisons use whole texts.
    keyed = rows.withColumns({"_head": F.substring("_content", 1, 16), "_hash": F.xxhash64("_content")})
    ranged = keyed.repartitionByRange("_head", "_hash", order).sortWithinPartitions("_head", "_hash", "_content", order)
    payload = rows.columns[2:]
    schema = StructType([*(rows.schema[c] for c in payload), *RUN_FIELDS])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _RunScan(payload, [f.name for f in schema.fields], first_only)
        for batch in batches:
            if batch.num_rows:
                yield from runs.add(batch)
        yield from runs.finish()

    return ranged.select("_hash", "_id", "_content", *payload).mapInArrow(scan, schema)


class _RunScan:
    """Scans sorted batches; holds back the rows of the last hash, whose run may go on."""

    def __init__(self, payload: list[str], names: list[str], first_only: bool):
        self.payload, self.names, self.first_only = payload, names, first_only
        self.part = TaskContext.get().partitionId()
        self.run, self.last_text, self.first_hash = -1, None, None
        self.held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]] = []
        self.texts: dict[int, str] = {}

    def add(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text, key = batch.column("_content"), batch.column("_hash").to_numpy()
        new = np.ones(len(key), dtype=bool)
        new[0] = self.last_text is None or text[0].as_py() != self.last_text
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        run = self.run + np.cumsum(new)
        self.run, self.last_text = int(run[-1]), text[-1].as_py()
        self.first_hash = key[0] if self.first_hash is None else self.first_hash
        other = np.flatnonzero(key != key[-1])
        cut = int(other[-1]) + 1 if len(other) else 0
        for i in np.flatnonzero(new & ((key == self.first_hash) | (np.arange(len(key)) >= cut))).tolist():
            self.texts[int(run[i])] = text[i].as_py()
        rows = batch.select(["_id", *self.payload])
        if cut:
            self._hold(rows.slice(0, cut), run[:cut], new[:cut], key[:cut])
            yield from self._emit(last=False)
        elif self.held and self.held[-1][3][-1] != key[0]:
            yield from self._emit(last=False)
        self._hold(rows.slice(cut), run[cut:], new[cut:], key[cut:])

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            yield from self._emit(last=True)

    def _hold(self, rows: pa.RecordBatch, run: np.ndarray, new: np.ndarray, key: np.ndarray) -> None:
        self.held.append((rows.filter(pa.array(new)) if self.first_only else rows, run, new, key))

    def _emit(self, last: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([h[0] for h in self.held]).combine_chunks()
        run, new, key = (np.concatenate([h[i] for h in self.held]) for i in (1, 2, 3))
        self.held = []
        size = np.bincount(run - run[0])
        edge = key == self.first_hash if not last else np.ones(len(key), dtype=bool)
        texts = [self.texts.get(int(r)) if e else None for r, e in zip(run[new], edge[new], strict=True)]
        self.texts = {r: t for r, t in self.texts.items() if r > run[-1]}
        start = np.flatnonzero(new)[run - run[0]]
        if self.first_only:
            shown, first = run[new], np.arange(int(new.sum()))
            new, edge_text = np.ones(len(shown), dtype=bool), texts
        else:
            shown, first = run, start
            edge_text = [None] * len(run)
            for i, t in zip(np.flatnonzero(new).tolist(), texts, strict=True):
                edge_text[i] = t
        ids = rows.column("_id").combine_chunks()
        table = pa.Table.from_arrays(
            [
                *(rows.column(c) for c in self.payload), ids.take(pa.array(first)), pa.array(size[shown - run[0]]),
                pa.array(new), pa.array(np.full(len(shown), self.part)), pa.array(shown),
                pa.array(edge_text, pa.string()),
            ],
            names=self.names,
        )
        yield from table.to_batches(max_chunksize=10_000)


def _join_edges(found: DataFrame) -> DataFrame:
    """Put together the runs of one text that lie at the edges of several partitions.

    The rows of such a run in partitions after the first give way to the first one's first row.
    """
    same = Window.partitionBy("_edge")
    edges = found.where("_edge is not null").select(
        F.col("_part").alias("_p"), F.col("_run").alias("_r"),
        F.first("_keep").over(same.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)).alias("_all_keep"),
        F.sum("_n").over(same).alias("_all_n"),
        (F.col("_part") == F.min("_part").over(same)).alias("_first_part"),
    )
    # At most the first and the last hash of each partition: a few rows for every partition.
    return found.join(F.broadcast(edges), (F.col("_part") == F.col("_p")) & (F.col("_run") == F.col("_r")), "left").withColumns({
        "_keep": F.when(F.col("_p").isNull(), F.col("_keep")).otherwise(F.col("_all_keep")),
        "_n": F.coalesce("_all_n", "_n"),
        "_kept": F.col("_kept") & F.coalesce("_first_part", F.lit(True)),
    })


def document_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays among documents of equal text, the one added last."""
    docs = read_corpus(spark, root, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_duplicates(docs, keep="largest", carry=("text_sha256",))
