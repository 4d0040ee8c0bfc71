"""Token ids of texts by a byte-level BPE tokenizer file, at the speed that whole corpora need."""
from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np

#: The split of byte-level BPE vocabularies before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose class (letter, digit, white space) may depend on a library's Unicode version.
_RARE = re.compile("[^\x00-ɏͰ-ϿЀ-ӿ‐-‧]")
_BOUNDARY = re.compile(r"(?<=\S)(?= )")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for single bytes in such vocabularies: printable bytes for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class CorpusTokenizer:
    """Gives the ids of the ``tokenizers`` library, added tokens inside texts included, without begin or end tokens.

    Where the file's merges are numbered in order, its vocabulary also runs as
    ``tiktoken`` ranks, which is several times faster; texts with characters
    that the two libraries might class differently stay with ``tokenizers``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pre, vocab = spec.get("pre_tokenizer") or {}, spec["model"].get("vocab", {})
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"].get("merges", [])]
        plain = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True) and not spec.get("normalizer")
        plain &= not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", []))
        #: Whether a text may be cut before a space that follows another character.
        self.splits_at_spaces = bool(plain) and not any(" " in t for t in added)
        self.fast = None
        if plain and [vocab[a + b] for a, b in merges] == list(range(256, 256 + len(merges))):
            letters = _byte_letters()
            ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
            self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
            self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        slow = [i for i, t in enumerate(texts) if self.fast is None or _RARE.search(t)]
        out = [[]] * len(texts)
        for i, found in zip(slow, self.library.encode_batch_fast([texts[i] for i in slow], add_special_tokens=False)):
            out[i] = found.ids
        for i in sorted(set(range(len(texts))).difference(slow)):
            special = self.special.search(texts[i])
            out[i] = self.fast.encode(texts[i], allowed_special="all") if special else self.fast.encode_ordinary(texts[i])
        return out

    def pieces(self, text: str, size: int) -> Iterator[str]:
        """The text in pieces of about ``size`` characters whose ids, one after another, are the text's ids."""
        start = 0
        while self.splits_at_spaces and len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]


@functools.lru_cache(maxsize=1)
def corpus_tokenizer(path: str) -> CorpusTokenizer:
    """The tokenizer of this worker process."""
    return CorpusTokenizer(path)


def ids_array(ids: list[int]) -> np.ndarray:
    return np.array(ids, dtype="<u4")
