"""Read plain dump text in blocks, so that many tasks share one large file.

A block may begin anywhere: within a record, even within a quoted field that holds
newlines. Three steps find out where:

1. Each block tells how it would end for every way in which it may begin.
2. These answers, a few bytes for each block, are chained along each file, which gives the
   true beginning of every block.
3. Each block is read from its first record on, up to the end of the last record that
   begins in it. The blocks before it say how many records came earlier.

A file of a single block is read once; of larger ones, all but the last block are read
three times. A file that cannot be read fails the job. The dialect is that of
``cadastral.sources.archives``.
"""

from __future__ import annotations

import io
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastral.sources.archives import BATCH_RECORDS, dialect_reader, open_path

# As in the archive scans: executors may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 << 20
#: Above this many blocks, a task reads several of them, one after the other.
MAX_TASKS = 20_000

# How a block may begin, and text that leads to the same state at a record's beginning.
# A quote that may end a field or be the first of two counts as FIELD_START: what follows
# it is read in the same way.
FIELD_START, IN_PLAIN, IN_QUOTED, RECORD_START = range(4)
LEAD_IN = (b"", b"x", b'"', b"")

_QUOTED = rb'"(?:[^"]++|"")*+'
_FIELD = rb"(?:" + _QUOTED + rb'"[^;\r\n]*+|[^";\r\n][^;\r\n]*+)?+'
_WHOLE_FIELDS = re.compile(rb"(?:" + _FIELD + rb"[;\r\n])*+")
_RECORD = re.compile(_FIELD + rb"(?:;" + _FIELD + rb")*+[\r\n]")
_OPEN_QUOTED = re.compile(_QUOTED)


def state_after(text: bytes) -> int:
    """The state at the end of text that begins where a field begins."""
    end = _WHOLE_FIELDS.match(text).end()
    if end == len(text):
        return RECORD_START if text[-1:] in (b"\r", b"\n") else FIELD_START
    quoted = _OPEN_QUOTED.match(text, end)
    if quoted is None:
        return IN_PLAIN
    after = len(text) - quoted.end()
    return IN_QUOTED if after == 0 else FIELD_START if after == 1 else IN_PLAIN


def first_record(text: bytes, state: int) -> int | None:
    """Where the first record begins in a block that begins in ``state``; None if none does."""
    if state == RECORD_START:
        return 0
    rest = _RECORD.match(LEAD_IN[state] + text)
    return None if rest is None else rest.end() - len(LEAD_IN[state])


def block_ends(text: bytes) -> list[int]:
    """The state at the end of a block for each state in which it may begin.

    Mostly, all of them agree on where the first record begins, so that the rest is read once.
    """
    ends, after = [], {len(text): RECORD_START}
    for state, lead_in in enumerate(LEAD_IN):
        begin = first_record(text, state)
        if begin is None:
            ends.append(state_after(lead_in + text))
            continue
        if begin not in after:
            after[begin] = state_after(text[begin:])
        ends.append(after[begin])
    return ends


def _read_block(path: str, start: int, size: int) -> bytes:
    with open_path(path) as file:
        file.seek(start)
        return file.read(size)


def _as_text(file) -> io.TextIOWrapper:
    return io.TextIOWrapper(file, encoding="latin-1", newline="")


def _block_records(path: str, start: int, size: int, state: int):
    """The fields of each record that begins in the block; blank lines are no records."""
    taken = 0 if state == RECORD_START else first_record(_read_block(path, start, size), state)
    if taken is None:
        return
    with open_path(path) as file:
        file.seek(start + taken)

        def lines():
            nonlocal taken
            for line in _as_text(file):
                taken += len(line)
                yield line

        reader = dialect_reader(lines())
        while taken < size:
            fields = next(reader, None)
            if fields is None:
                return
            if fields:
                yield fields


def _find_ends(batches):
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            row["ends"] = block_ends(_read_block(row["path"], row["start"], row["size"]))
            yield pa.RecordBatch.from_pylist([row])


def _chain(blocks):
    """The state at the beginning of each block of one file."""
    blocks = blocks.sort_values("start")
    states = [RECORD_START]
    for ends in blocks["ends"].iloc[:-1]:
        states.append(RECORD_START if ends is None else int(ends[states[-1]]))
    return blocks[["path", "start", "size", "is_last"]].assign(state=states)


def _count_records(batches):
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            row["records"] = 0
            # No block comes after the last one and needs its count.
            if not row["is_last"]:
                text = _read_block(row["path"], row["start"], row["size"])
                begin = first_record(text, row["state"])
                if begin is not None:
                    # A record that the block's end cuts off counts as well.
                    row["records"] = sum(map(bool, dialect_reader(_as_text(io.BytesIO(text[begin:])))))
            yield pa.RecordBatch.from_pylist([row])


def _read_records(batches):
    import pyarrow as pa

    schema = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("fields", pa.list_(pa.string()))])

    def packed(path, last, fields):
        numbers = range(last - len(fields) + 1, last + 1)
        return pa.RecordBatch.from_arrays([pa.array([path] * len(fields), pa.string()), pa.array(numbers, pa.int64()), pa.array(fields, schema.field("fields").type)], schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            number, held = row["before"], []
            for fields in _block_records(row["path"], row["start"], row["size"], row["state"]):
                number += 1
                held.append(fields)
                if len(held) == BATCH_RECORDS:
                    yield packed(row["path"], number, held)
                    held = []
            yield packed(row["path"], number, held)


def scan_text_records(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Records of unzipped dump files: (path, record_no from 1 in file order, fields).

    ``files`` has the ``path`` and ``length`` of each file, as list_files gives them. An
    empty file has no records.
    """
    step = F.lit(block_bytes).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, step)).alias("start")
    blocks = files.where("length > 0").select("path", "length", starts)
    tasks = files.select(F.sum(F.ceil(F.col("length") / step))).first()[0]
    tasks = max(1, min(int(tasks or 0), MAX_TASKS))
    blocks = blocks.select("path", "start", F.least(step, F.col("length") - F.col("start")).alias("size"), (F.col("start") + step >= F.col("length")).alias("is_last"))

    block = "path string, start long, size long, is_last boolean"
    # Nothing follows a last block, so that how it ends does not matter.
    ends = blocks.where("not is_last").repartition(tasks).mapInArrow(_find_ends, f"{block}, ends array<long>")
    ends = ends.unionByName(blocks.where("is_last").withColumn("ends", F.lit(None).cast("array<long>")))
    begun = ends.groupBy("path").applyInPandas(_chain, f"{block}, state long")
    counted = begun.repartition(tasks).mapInArrow(_count_records, f"{block}, state long, records long")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
    return numbered.repartition(tasks).mapInArrow(_read_records, "path string, record_no long, fields array<string>")
