"""BPE encoding and decoding by one walk over sorted words.

The encoding of a string under byte-pair merges is the one sequence of tokens
in which every two neighbours stay apart when merged on their own. So the
encoding of a prefix is known from its last token and the encoding of what
comes before that. The distinct words of a batch are taken in order; the last
token of each beginning follows from those of the shorter ones, and words that
begin alike share that work.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from array import array

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.common import id_and_text, map_texts, read

WORD_END = "</w>"
PLAIN = re.compile(r"[!-&(-;=-~]+")
PLAIN_WORD = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")


class WordTokenizer:
    """Encodes and decodes with a vocabulary file of word-end BPE (see ``from_file``)."""

    def __init__(self, spec: dict):
        from tokenizers import Tokenizer

        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"]:
            raise ValueError("expected a BPE vocabulary with word ends and no decoder")
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (self.vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        whole = Tokenizer.from_str(json.dumps(spec))
        self.normalize, self.cut = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.halves = {left + right: (left, right) for left, right in self.ranks}
        self.longest = max(map(len, self.vocab))
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> "WordTokenizer":
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that stand at one side of a token while it is merged together.

        Each comes with the rank of the merge that ends it; the whole token's never comes.
        """
        if (pieces := self.edges.get((token, side))) is None:
            pieces, piece = [(token, len(self.ranks))], token
            while piece in self.halves:
                rank = self.ranks[self.halves[piece]]
                piece = self.halves[piece][side]
                pieces.append((piece, rank))
            self.edges[token, side] = pieces
        return pieces

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins two neighbouring tokens before their own merges are done.

        Merges run by rank, and from left to right at equal rank.
        """
        if (known := self.apart.get((left, right))) is None:
            if len(self.apart) >= 1_000_000:
                self.apart.clear()
            known = not any(
                (rank := self.ranks.get((a, b))) is not None and rank < a_ends and rank <= b_ends
                for a, a_ends in self.edge(left, 1) for b, b_ends in self.edge(right, 0)
            )
            self.apart[left, right] = known
        return known

    def last_token(self, path: str, lasts: list[str], end: str = "") -> str:
        """The last token of the encoding of ``path``; ``lasts[i]`` is that of its first i characters."""
        vocab, apart, size = self.vocab, self.apart, len(path)
        for at in range(size - 1, max(size - self.longest, 0) - 1, -1):
            token = path[at:] + end
            if token in vocab:
                if not at:
                    return token
                if (known := apart.get((lasts[at], token))) is None:
                    known = self.stay_apart(lasts[at], token)
                if known:
                    return token
        raise ValueError(f"the vocabulary cannot encode {path!r}")

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of distinct words, taken in order, so that each goes on where it parts from the one before."""
        vocab, last_token = self.vocab, self.last_token
        found, before, lasts = {}, "", [""]
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del lasts[same + 1:]
            for n in range(len(lasts), len(word)):
                lasts.append(last_token(word[:n], lasts))
            token = last_token(word, lasts, WORD_END)
            ids, at = [vocab[token]], len(word) - len(token) + len(WORD_END)
            while at:
                ids.append(vocab[lasts[at]])
                at -= len(lasts[at])
            found[word] = array("I", reversed(ids)).tobytes()
            before = word
        return found

    def split(self, chunk: str) -> list[str]:
        """The words and special tokens of a stretch without blanks, as the vocabulary spells them.

        Printable ASCII without an apostrophe or ``<`` needs none of the library's rules but lower case.
        """
        if PLAIN.fullmatch(chunk):
            return PLAIN_WORD.findall(chunk.lower())
        parts = self.specials.split(chunk) if self.specials else [chunk]
        found = []
        for i, part in enumerate(parts):
            found += [part] if i % 2 else [w for w, _ in self.cut(self.normalize(part))] if part else []
        return found

    def encode(self, texts: list[str], together: int = 500, memory: int = 400_000) -> list[bytes]:
        """The ids of each whole text, as unsigned 32-bit little-endian integers.

        Words never span a blank, so texts are cut at blanks and each distinct
        stretch is encoded once. The new ones of ``together`` texts are sorted
        together; about ``memory`` are remembered for later texts.
        """
        out = []
        for i in range(0, len(texts), together):
            cut = [text.replace("\n", " ").split(" ") for text in texts[i:i + together]]
            if len(self.known) > memory:
                self.known.clear()
            self.learn(set().union(*cut).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode new stretches of text and remember them; a plain word is a stretch of its own."""
        gc.disable()  # words are many small lists, and none of them is garbage yet
        try:
            split = {c: self.split(c) for c in chunks}
            words = {w for ws in split.values() for w in ws}.difference(self.special)
            ids = {w: self.known[w] for w in words if w in self.known and PLAIN.fullmatch(w)}
            new = self.encode_words(words.difference(ids))
            ids |= new | {t: array("I", [n]).tobytes() for t, n in self.special.items()}
            self.known |= {w: i for w, i in new.items() if PLAIN.fullmatch(w)}
            self.known |= {c: b"".join(map(ids.__getitem__, ws)) for c, ws in split.items()}
        finally:
            gc.enable()

    def decode(self, ids: bytes) -> str:
        """The tokens of a text, joined by spaces; special tokens stay."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens and ids (binary: unsigned 32-bit little-endian). A null text counts as empty.

    ``vocabulary`` is the vocabulary file's content, which travels with the tasks.
    """

    def make():
        tokenizer = WordTokenizer(json.loads(vocabulary))
        return lambda texts: {"ids": tokenizer.encode(texts)}

    encoded = map_texts(id_and_text(docs, id_col, text_col), "ids binary", make)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Turn rows of doc_id and ids back into doc_id, ids and text."""
    schema = encoded.select("doc_id", "ids").schema.add("text", "string")

    def run(batches):
        tokenizer = WordTokenizer(json.loads(vocabulary))
        for batch in batches:
            yield batch.assign(text=[tokenizer.decode(ids) for ids in batch["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(run, schema)


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text in one pass; per row doc_id, n_tokens and SHA-256 digests of ids and decoded text."""

    def make():
        tokenizer = WordTokenizer(json.loads(vocabulary))
        digest = lambda data: hashlib.sha256(data).hexdigest()

        def compute(texts):
            encoded = tokenizer.encode(texts)
            return {
                "n_tokens": [len(ids) // 4 for ids in encoded],
                "ids_sha256": [digest(ids) for ids in encoded],
                "decoded_sha256": [digest(tokenizer.decode(ids).encode()) for ids in encoded],
            }

        return compute

    return map_texts(id_and_text(docs), "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def vocabulary_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a vocabulary file; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return round_trip_digests(read(spark, folder, "documents"), vocabulary_file())
