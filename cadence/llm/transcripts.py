"""Recovering chat turns from raw transcripts with a hidden Markov model.

A state is a role and whether a line opens a turn or continues one. Lines
show their speaker marker, if any, their ending and their length. Viterbi
finds the likeliest roles. A long transcript is cut into blocks: each gives
the best score from every state before it to every state at its end, these
small matrices are joined in order, and each block is then decoded between
the states found. That is the same path as over the whole transcript.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text import WHITE_CHARS, stored

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
# Parts of a transcript that are decoded together.
BLOCK_PARTS = 64
# A short word before a colon, bracket or bar at the start of a line, with any decoration.
MARKER = re.compile(r"\W{0,4}([^\W\d_]{1,12})\W{0,3}?(?::|>|\]|\|)\W{0,3}\s*")
# Markers seen less often in training count as unknown.
LEAST_SEEN = 3


def observe(line: str) -> tuple[str, str, str]:
    """What a line shows: its marker, its last character and its length class."""
    found = MARKER.match(line)
    text = line[found.end() :] if found else line
    last = text.rstrip()[-1:]
    return ("m:" + (found[1].lower() if found else ""), "e:" + (last if last in "?!.:" else "-" if last else ""), f"n:{min(9, len(text).bit_length())}")


class RoleModel:
    """Log probabilities of first states, steps between states and observations."""

    def __init__(self, counts: dict[tuple[str, str, str], int]):
        total = Counter()
        for (kind, _, what), n in counts.items():
            total[kind, what] += n
        rare = {what for (kind, what), n in total.items() if kind == "shows" and what.startswith("m:") and n < LEAST_SEEN}
        names = [f"{role}/{opens}" for role, opens in STATES]
        self.first = np.log([counts.get(("first", s, ""), 0) + 0.1 for s in names])
        steps = np.array([[counts.get(("step", s, t), 0) + 0.1 for t in names] for s in names])
        self.steps = np.log(steps / steps.sum(axis=1, keepdims=True))
        self.shows: dict[str, np.ndarray] = {}
        for kind in "men":
            values = sorted({what for (k, _, what) in counts if k == "shows" and what[0] == kind and what not in rare}) + [kind + "?"]
            table = np.array([[counts.get(("shows", s, v), 0) + 0.1 for s in names] for v in values])
            for v, row in zip(values, np.log(table / table.sum(axis=0))):
                self.shows[v] = row

    def scores(self, line: str) -> np.ndarray:
        return sum(self.shows.get(v, self.shows[v[0] + "?"]) for v in observe(line))

    def transfer(self, lines: list[str], first: bool) -> np.ndarray:
        """Best score from each state before the lines to each state at their end. At a start, all rows are alike."""
        best = None
        for line in lines:
            own = self.scores(line)
            if best is None:
                best = (np.tile(self.first, (len(STATES), 1)) if first else self.steps) + own
            else:
                best = (best[:, :, None] + self.steps).max(axis=1) + own
        return best

    def decode(self, lines: list[str], before: int | None, end: int | None) -> list[int]:
        """The likeliest states of the lines between a state before them (none at the start) and one at their end."""
        back, best = [], None
        for line in lines:
            if best is None:
                best = self.first if before is None else self.steps[before]
            else:
                from_ = best[:, None] + self.steps
                back.append(from_.argmax(axis=0))
                best = from_.max(axis=0)
            best = best + self.scores(line)
        path = [int(best.argmax()) if end is None else end]
        for pointers in reversed(back):
            path.append(int(pointers[path[-1]]))
        return path[::-1]


def fit_roles(parts: DataFrame) -> RoleModel:
    """Learns from labelled parts: (id, part, role, text), each part one turn of a raw transcript."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for part, role, before, text in zip(batch["part"], batch["role"], batch["before"], batch["text"]):
                if role not in ROLES:
                    continue
                state = f"{role}/True"
                seen[("first", state, "") if before not in ROLES else ("step", f"{before}/False", state)] += 1
                if before in ROLES:
                    seen["step", f"{before}/True", state] += 1
                for k, line in enumerate((text or "").split("\n")):
                    if k:
                        seen["step", state, f"{role}/False"] += 1
                        state = f"{role}/False"
                    for what in observe(line):
                        seen["shows", state, what] += 1
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "state", "what", "n"])

    before = F.lag("role").over(Window.partitionBy("id").orderBy("part"))
    counts = parts.select("part", "role", before.alias("before"), "text").mapInPandas(count, "kind string, state string, what string, n long")
    # Rare markers are dropped before the counts are read, so their number is bounded by that of roles and usual markers.
    summed = counts.groupBy("kind", "state", "what").agg(F.sum("n").alias("n")).where((F.col("kind") != "shows") | (F.col("n") >= LEAST_SEEN))
    return RoleModel({(r["kind"], r["state"], r["what"]): r["n"] for r in summed.collect()})


def parse_transcripts(parts: DataFrame, model: RoleModel, template: str = "<|{role}|>\n{text}\n<|end|>") -> DataFrame:
    """Turns of raw transcripts: ``id``, ``turn`` from 0, ``role``, ``text`` without markers, and ``rendered``.

    ``parts`` has (id, part, text): pieces of each transcript in order, of one
    or more lines. A null text is an empty line; a transcript of blank lines
    gives one empty turn. Repeated parts are read in turn; other columns are
    ignored.
    """
    parts = parts.select(F.col("id"), F.col("part").cast("long").alias("part"), F.coalesce("text", F.lit("")).alias("text")).withColumn("block", F.floor(F.col("part") / BLOCK_PARTS))
    kind = parts.schema["id"].dataType.simpleString()
    firsts = parts.groupBy("id").agg(F.min("block").alias("first"))
    parts = stored(parts.join(firsts, "id"), "transcript-parts")

    def lines_of(block: pd.DataFrame) -> list[str]:
        return [line for text in block.sort_values(["part", "text"])["text"] for line in text.split("\n")]

    def measure(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": [key[0]], "block": [key[1]], "best": [model.transfer(lines_of(block), key[1] == key[2]).ravel()]})

    def join(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        best, back = np.zeros(len(STATES)), []
        for own in blocks["best"]:
            paths = best[:, None] + np.asarray(own).reshape(len(STATES), -1)
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0)
        ends = [int(best.argmax())]
        for pointers in reversed(back):
            ends.append(int(pointers[ends[-1]]))
        ends.reverse()
        return pd.DataFrame({"id": key[0], "block": blocks["block"], "before": ends[:-1], "end": ends[1:]})

    long = parts.groupBy("id").agg(F.max("block").alias("last"), F.min("block").alias("low")).where("last > low").select("id")
    cut = parts.join(long, "id").groupBy("id", "block", "first").applyInPandas(measure, f"id {kind}, block long, best array<double>")
    borders = stored(cut.groupBy("id").applyInPandas(join, f"id {kind}, block long, before int, end int"), "transcript-borders")

    def decode(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        lines = lines_of(block)
        before, end = (None if pd.isna(block[c].iat[0]) else int(block[c].iat[0]) for c in ("before", "end"))
        path = model.decode(lines, None if key[1] == key[2] else before, end)
        rows: list[tuple] = []
        for k, (line, state) in enumerate(zip(lines, path)):
            role, opens = STATES[state]
            found = MARKER.match(line) if opens and observe(line)[0] in model.shows else None
            text = line[found.end() :] if found else line
            if rows and not opens and rows[-1][3] == role:
                rows[-1][5].append(text)
            else:
                rows.append((key[0], key[1], k, role, opens, [text]))
        return pd.DataFrame([(*r[:5], "\n".join(r[5])) for r in rows], columns=["id", "block", "line", "role", "opens", "text"])

    pieces = parts.join(borders, ["id", "block"], "left").groupBy("id", "block", "first").applyInPandas(decode, f"id {kind}, block long, line long, role string, opens boolean, text string")
    order = Window.partitionBy("id").orderBy("block", "line")
    starts = F.coalesce(F.col("opens") | (F.lag("role").over(order) != F.col("role")), F.lit(True)) | (F.row_number().over(order) == 1)
    turns = pieces.withColumn("starts", starts.cast("int")).withColumn("turn", F.sum("starts").over(order) - 1)
    joined = turns.groupBy("id", "turn").agg(F.first("role").alias("role"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "text"))), lambda x: x.text), "\n").alias("text"))
    plain = F.btrim("text", F.lit(WHITE_CHARS))
    before, _, rest = template.partition("{role}")
    middle, _, after = rest.partition("{text}")
    return joined.select("id", "turn", "role", plain.alias("text"), F.concat(F.lit(before), "role", F.lit(middle), plain, F.lit(after)).alias("rendered"))
