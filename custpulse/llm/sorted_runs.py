"""Finding equal strings by a distributed merge sort that knows common prefixes.

Each task sorts its strings into runs and writes them front-coded: per string, how many
bytes it shares with the one before, and the rest.  Runs are cut at common splitters, and
each range of the order is merged by a loser tree.  The tree keeps for every waiting
string how many bytes it shares with the last one put out.  The string that shares more
comes first, and only equal numbers need a look at the bytes, from there on.  So a known
prefix is never compared again.

Equal strings of a run are one entry, so a range holds a string at most once per run,
however often the corpus repeats it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from custpulse.llm.common import stored

_RUN_STRINGS = 50_000
_PIECE_STRINGS = 32
_RANGE_STRINGS = 50_000
_PIECES = pa.schema([("run", pa.int64()), ("entry", pa.int32()), ("head", pa.binary()), ("tail", pa.binary()), ("shared", pa.binary()),
                     ("rest", pa.binary()), ("entries", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])
_PIECES_DDL = ("run bigint, entry int, head binary, tail binary, shared binary, rest binary, entries array<int>, keys array<bigint>, "
               "places array<int>")


def front_coded(strings: list[bytes]) -> tuple[bytes, bytes]:
    """What each of the sorted strings, all equally long, shares with the one before, and the rest of each."""
    table = np.frombuffer(b"".join(strings), np.uint8).reshape(len(strings), -1)
    differs = table[1:] != table[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), table.shape[1]).astype(np.int32)
    shared = np.append(np.int32(0), shared)
    return shared.tobytes(), b"".join(s[k:] for s, k in zip(strings, shared.tolist()))


def decoded(shared: bytes, rest: bytes, length: int) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded piece, each with what it shares with the one before."""
    string, at = b"", 0
    for same in np.frombuffer(shared, np.int32).tolist():
        string = string[:same] + rest[at:at + length - same]
        at += length - same
        yield string, same


def merged(runs: list[Iterator[tuple[bytes, int]]], length: int) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: for each string in order, its run and what it shares with the string before."""
    k = len(runs)
    texts, shared = [b""] * k, [0] * k

    def advance(run: int) -> None:
        texts[run], shared[run] = next(runs[run], (b"", -1))

    def play(a: int, b: int) -> tuple[int, int]:
        """The run whose string comes first, and the other; ended runs, at -1, come last."""
        same = shared[a]
        if same != shared[b]:
            return (a, b) if same > shared[b] else (b, a)
        if same < 0:
            return a, b
        x, y = int.from_bytes(texts[a][same:]), int.from_bytes(texts[b][same:])
        if x > y:
            a, b = b, a
        shared[b] = length - ((x ^ y).bit_length() + 7) // 8
        return a, b

    for run in range(k):
        advance(run)
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    first = winners[1] if k > 1 else 0
    while k and shared[first] >= 0:
        yield first, shared[first]
        advance(first)
        node = (first + k) // 2
        while node:
            first, losers[node] = play(first, losers[node])
            node //= 2


def _run_pieces(run: int, strings: list[tuple[bytes, int, int]]) -> Iterator[dict]:
    """Sort strings with their text's key and place, and cut them into front-coded pieces."""
    strings.sort()
    distinct, owners = [], []
    for string, key, place in strings:
        if not distinct or string != distinct[-1]:
            distinct.append(string)
            owners.append([])
        owners[-1].append((key, place))
    for at in range(0, len(distinct), _PIECE_STRINGS):
        part = distinct[at:at + _PIECE_STRINGS]
        shared, rest = front_coded(part)
        own = [(at + k, *owner) for k, some in enumerate(owners[at:at + _PIECE_STRINGS]) for owner in some]
        entries, keys, places = map(list, zip(*own))
        yield {"run": run, "entry": at, "head": part[0], "tail": part[-1], "shared": shared, "rest": rest,
               "entries": entries, "keys": keys, "places": places}


def repeated_strings(rows: DataFrame, length: int) -> DataFrame:
    """Text keys and places of the strings that occur more than once among those given.

    ``rows`` needs text_key, text (binary) and places, an array of the first and last
    start of stretches of strings, all ``length`` bytes long.  Stretches may overlap and reach
    beyond the text's ends; each whole string counts once.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, strings = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for key, text, places in zip(*(batch.column(name) for name in ("text_key", "text", "places"))):
                key, text = key.as_py(), text.as_py()
                done = 0
                for first, last in sorted((p["first"], p["last"]) for p in places.as_py()):
                    for at in range(max(first, done), min(last, len(text) - length) + 1):
                        strings.append((text[at:at + length], key, at))
                        if len(strings) == _RUN_STRINGS:
                            yield pa.RecordBatch.from_pylist(list(_run_pieces(run, strings)), _PIECES)
                            run, strings = run + 1, []
                    done = max(done, last + 1)
        if strings:
            yield pa.RecordBatch.from_pylist(list(_run_pieces(run, strings)), _PIECES)

    pieces = stored(rows.select("text_key", "text", "places").mapInArrow(sort, _PIECES_DDL), "sorted-runs")
    ranges = pieces.count() * _PIECE_STRINGS // _RANGE_STRINGS + 1
    heads = pieces.select("head").repartitionByRange(ranges, "head").groupBy(F.spark_partition_id()).agg(F.min("head").alias("head"))
    splitters = sorted(bytes(row.head) for row in heads.collect())[1:]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for piece in batch.to_pylist():
                low, high = bisect_right(splitters, piece["head"]), bisect_right(splitters, piece["tail"])
                if low == high:
                    out.append((low, piece["run"], piece["entry"], piece["shared"], piece["rest"]))
                    continue
                parts = {}
                for k, (string, _) in enumerate(decoded(piece["shared"], piece["rest"], length)):
                    parts.setdefault(bisect_right(splitters, string), (piece["entry"] + k, []))[1].append(string)
                out += [(number, piece["run"], entry, *front_coded(part)) for number, (entry, part) in parts.items()]
            types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            columns = zip(*out) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["range", "run", "entry", "shared", "rest"])

    def merge(table: pa.Table) -> pa.Table:
        runs = {}
        for piece in table.sort_by([("run", "ascending"), ("entry", "ascending")]).to_pylist():
            runs.setdefault(piece["run"], []).append(piece)

        def strings(run: list[dict]) -> Iterator[tuple[bytes, int]]:
            before = None
            for piece in run:
                for string, same in decoded(piece["shared"], piece["rest"], length):
                    if same == 0 and before is not None:
                        # The first string of a piece is written whole.
                        same = np.argmax(np.frombuffer(before, np.uint8) != np.frombuffer(string, np.uint8)).item()
                    yield string, same
                    before = string

        names = list(runs)
        entries = [run[0]["entry"] - 1 for run in runs.values()]
        found, last = set(), None
        for run, same in merged([strings(run) for run in runs.values()], length):
            entries[run] += 1
            this = names[run], entries[run]
            if same == length:
                found |= {last, this}
            last = this
        found = list(zip(*found)) or [[], []]
        return pa.table({"run": pa.array(found[0], pa.int64()), "entry": pa.array(found[1], pa.int32())})

    parts = pieces.select("run", "entry", "head", "tail", "shared", "rest").mapInArrow(
        cut, "range int, run bigint, entry int, shared binary, rest binary")
    across = parts.groupBy("range").applyInArrow(merge, "run bigint, entry int")
    owners = pieces.select("run", F.explode(F.arrays_zip("entries", "keys", "places")).alias("o")).select(
        "run", F.col("o.entries").alias("entry"), F.col("o.keys").alias("text_key"), F.col("o.places").alias("place"))
    within = owners.groupBy("run", "entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run", "entry")
    repeated = across.unionByName(within).distinct()
    return owners.join(repeated, ["run", "entry"]).select("text_key", "place")
