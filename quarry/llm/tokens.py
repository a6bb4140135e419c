"""Token ids of texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re

from tokenizers import Tokenizer, normalizers

#: A space inside a run of white space: there the text can't be cut into words that encode alone.
INNER_SPACE = re.compile(r" (?=\s|\Z)")
UNSAFE_SPACE = re.compile(r"\s (?=\s|\Z)")
PUNCTUATION = ".,;:!?*$%&#)\""


def tokenizer_text(path: str | None = None) -> str:
    """The content of a tokenizer file, read where the job is planned.

    Tasks get the content, so executors need no file of their own. ``path``
    defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Ids of words that follow a space, encoded when first asked for.

    A byte-level vocabulary always splits between letters and the punctuation
    after them, so a word is encoded once for all its endings.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.model, self.as_bytes = tokenizer.model, normalizers.ByteLevel().normalize_str
        self.whole = tokenizer.encode
        self.id_bytes = [n.to_bytes(4, "little") for n in range(tokenizer.get_vocab_size())]
        self.tails: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return b"".join([self.id_bytes[n] for n in self.whole(text, add_special_tokens=False).ids])

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            found = self.model.tokenize("\u0120" + (word if word.isascii() else self.as_bytes(word)))
            ids = b"".join([self.id_bytes[x.id] for x in found])
        else:
            stem = word.rstrip(PUNCTUATION)
            tail = word[len(stem):]
            if tail and stem.isalpha():
                if tail not in self.tails:
                    self.tails[tail] = self.encode(tail)
                ids = self[stem] + self.tails[tail]
            else:
                ids = self.encode(" " + word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts into little-endian unsigned 32-bit token ids.

    A byte-level vocabulary splits a text at every first space after a word, so
    words can be encoded alone and kept: the tokenizer sees each word once per
    worker instead of once per use. Texts with longer runs of white space or an
    added token's text, and vocabularies that split in another way, are encoded whole.
    """

    def __init__(self, content: str, cached_words: int = 500_000):
        self.tokenizer = Tokenizer.from_str(content)
        parts = json.loads(content)
        self.added = [x["content"] for x in parts.get("added_tokens") or []]
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.cached_words, self.words = cached_words, _Words(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if not self.by_word or any(x in text for x in self.added) or INNER_SPACE.search(text) and UNSAFE_SPACE.search(text):
            return self.words.encode(text)
        if len(self.words) > self.cached_words:
            self.words.clear()
            self.words.tails.clear()
        first, *rest = text.split(" ")
        return self.words.encode(first) + b"".join(map(self.words.__getitem__, rest))


_encoders: dict[tuple[int, int], TextEncoder] = {}


def encoder(content: str, cached_words: int = 500_000) -> TextEncoder:
    """The worker's encoder for this tokenizer, kept from task to task with the ids of up to ``cached_words`` words."""
    key = hash(content), cached_words
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(content, cached_words)
    return _encoders[key]
