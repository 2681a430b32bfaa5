"""Exact token counts at every prefix of a text, by dynamic programming.

In byte-pair encoding, the encoding of a prefix is that of a shorter prefix
plus one last token, and a token can follow another exactly if the two
encode to themselves when joined. So the count at each prefix follows from
the counts before it. The counts are stored as one signed step per
character; how many tokens a truncated text has, or how much text fits a
budget, is then read from the steps without encoding anything again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.token_cache import CHUNK, SPACE, load_tokenizer, visible

# Split pattern of the byte-level vocabularies.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEADING = re.compile(f"[{SPACE}]*")
# A worker forgets what it has learnt beyond about this many bytes; an entry takes about ENTRY besides its characters.
CACHE_BYTES = 250_000_000
ENTRY = 200


class PrefixCounter:
    """Token counts of all prefixes under one byte-level tokenizer file."""

    def __init__(self, path: str):
        import regex

        self.tokenizer = load_tokenizer(path)
        self.split = regex.compile(PIECE).findall
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special_split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.longest: dict[str, int] = {}
        for token in self.vocabulary:
            self.longest[token[-1]] = max(len(token), self.longest.get(token[-1], 0))
        self.pairs: dict[tuple[str, str], bool] = {}
        # Steps of the chunks and pieces seen so far: by how much each character changes the token count.
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def _follows(self, pair: tuple[str, str]) -> bool:
        found = self.pairs.get(pair)
        if found is None:
            self.held += ENTRY
            found = self.pairs[pair] = [t.value for t in self.tokenizer.model.tokenize(pair[0] + pair[1])] == [*pair]
        return found

    def _learn_pieces(self, new: set[str]) -> None:
        """Runs the dynamic program over new pieces, in order, so that each starts from the prefix it shares with the one before."""
        vocabulary, longest, follows = self.vocabulary, self.longest, self._follows
        before, last, counts = "", [""], [0]
        for shown, piece in sorted((p if p.isascii() and p.isalpha() else visible(p), p) for p in new):
            shared = len(commonprefix((before, shown)))
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(shown) + 1):
                # Of all tokens that end here, exactly one follows the last token before it. Often it extends the previous one.
                start = end - 1 - len(last[-1])
                token = last[-1] + shown[end - 1]
                if token not in vocabulary or (start and not follows((last[start], token))):
                    for start in range(max(0, end - longest[shown[end - 1]]), end):
                        token = shown[start:end]
                        if token in vocabulary and (not start or follows((last[start], token))):
                            break
                last.append(token)
                counts.append(counts[start] + 1)
            before, own = shown, counts
            if not piece.isascii():
                own = [counts[n] for n in accumulate((len(c.encode()) for c in piece), initial=0)]
            elif piece in ("'re", "'ve", "'ll"):  # cut short, the mark and the letter are two pieces
                own = [0, 1, 2, counts[3]]
            self.pieces[piece] = bytes([(b - a) & 255 for a, b in pairwise(own)])

    def _chunk_steps(self, chunk: str, pieces: list[str]) -> bytes:
        steps = b"".join(map(self.pieces.__getitem__, pieces))
        space = LEADING.match(chunk).end()
        if space < 2:
            return steps
        # A prefix that ends within white space has the whole run as one piece.
        run = self.pieces[chunk[:space]]
        if space == len(chunk):
            return run
        back = self._total(steps[: space + 1]) - self._total(run)
        return run + np.int8(back).tobytes() + steps[space + 1 :]

    def _learn(self, new: set[str]) -> None:
        split = {chunk: self.split(chunk) for chunk in new}
        runs = {chunk[: LEADING.match(chunk).end()] for chunk in new} - {""}
        new_pieces = runs.union(*split.values()).difference(self.pieces)
        self._learn_pieces(new_pieces)
        self.chunks.update((chunk, self._chunk_steps(chunk, pieces)) for chunk, pieces in split.items())
        self.held += sum(ENTRY + 2 * len(x) for x in (*new, *new_pieces))

    def _plain_steps(self, parts: list[str]) -> bytes:
        if new := set(parts).difference(self.chunks):
            self._learn(new)
        return b"".join(map(self.chunks.__getitem__, parts))

    def all_steps(self, texts: list[str]) -> Iterator[bytes]:
        """``steps`` of many texts; new chunks are learnt for about a million characters at once."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and size < 1_000_000:
                size, end = size + len(texts[end]), end + 1
            if self.held > CACHE_BYTES:
                self.chunks.clear(), self.pieces.clear(), self.pairs.clear()
                self.held = 0
            split = [None if self.special_split.search(t) else CHUNK.findall(t) for t in texts[at:end]]
            if new := set().union(*filter(None, split)).difference(self.chunks):
                self._learn(new)
            yield from (self.steps(t) if parts is None else self._plain_steps(parts) for t, parts in zip(texts[at:end], split))
            at = end

    def steps(self, text: str) -> bytes:
        """For each character, by how much the token count changes when it is added, as a signed byte."""
        out, at = b"", 0
        for found in self.special_split.finditer(text):
            # Until its last character, a special string is ordinary text; then it is one token.
            before = self._total(self._plain_steps(CHUNK.findall(text[at : found.start()])))
            partial = self._plain_steps(CHUNK.findall(text[at : found.end() - 1]))
            out += partial + np.int8(before + 1 - self._total(partial)).tobytes()
            at = found.end()
        return out + self._plain_steps(CHUNK.findall(text[at:]))

    @staticmethod
    def _total(steps: bytes) -> int:
        return int(np.frombuffer(steps, "int8").sum(dtype="int64"))


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_prefixes(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", budget: int = 512) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens``, ``chars_in_budget`` and ``prefix_steps``.

    ``prefix_steps`` holds one signed byte per character, and
    ``chars_in_budget`` is the length of the longest prefix of at most ``budget`` tokens.

    Special strings inside a text are single tokens, as the tokenizer treats
    them by default. A null text counts as empty, with no steps. Repeated
    rows are counted each; other columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer)
        for batch in batches:
            steps = list(counter.all_steps(batch["body"].tolist()))
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": [counter._total(s) for s in steps], "chars_in_budget": [_chars_within(s, budget) for s in steps], "prefix_steps": steps})

    body = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), body.alias("body"), F.octet_length(body).cast("long").alias("n_bytes"))
    return rows.mapInPandas(count, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long, chars_in_budget long, prefix_steps binary").withColumnRenamed("id", id_col)


def _chars_within(steps: bytes, budget: int) -> int:
    return int(np.flatnonzero(np.cumsum(np.frombuffer(b"\0" + steps, "int8"), dtype="int64") <= budget)[-1])


def tokens_at(steps: Column, n_chars: int) -> Column:
    """Tokens of the text cut to its first ``n_chars`` characters."""

    @F.pandas_udf("long")
    def read(column: pd.Series) -> pd.Series:
        return column.map(lambda s: PrefixCounter._total(s[:n_chars]))

    return read(steps)


def chars_within(steps: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    @F.pandas_udf("long")
    def read(column: pd.Series) -> pd.Series:
        return column.map(lambda s: _chars_within(s, budget))

    return read(steps)
