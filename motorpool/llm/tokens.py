"""Token ids of whole texts, word by word, with a bounded memory of words seen before.

The tokenizer never joins characters across white space, so a text's ids are the ids
of its words in order. Each Python worker keeps the words that it has met in two texts;
most of a corpus consists of them, which saves most of the tokenizer's work.
"""

from __future__ import annotations

import gc
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from motorpool.llm.corpus import hand_back_memory

#: Words for which lower-casing and the split below equal the tokenizer's own steps:
#: printable ASCII and the accented Latin letters that have one code point.
PLAIN = re.compile(r"[\x20-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff]+")
#: Entries kept at most; a full memory is emptied, which costs time and changes no result.
MOST_WORDS, MOST_PIECES = 1_200_000, 600_000
#: A word is kept when a second text has it, as many never come again. Marks tell which were met.
LAST_MARK = (1 << 22) - 1


class WordEncoder:
    """Ids of texts as packed little-endian unsigned 32-bit integers."""

    def __init__(self, file: str):
        self.whole = Tokenizer.from_file(file)
        self.parts = Tokenizer(self.whole.model)
        self.parts.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        special = [re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.met = bytearray(LAST_MARK + 1)

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text. Bytes split at ASCII white space only, as is needed here:
        Python also splits str at control characters that the tokenizer keeps."""
        words = (text or b"").split()
        ids = list(map(self.words.get, words))
        if None in ids:
            new = {word for word, known in zip(words, ids) if known is None}
            found = self.learn(list(new))
            if len(self.words) + len(new) > MOST_WORDS:
                self.words = {}
            for word in new:
                place = hash(word) & LAST_MARK
                if self.met[place]:
                    self.words[word] = found[word]
                self.met[place] = 1
            ids = [found[word] if known is None else known for word, known in zip(words, ids)]
        return b"".join(ids)

    def learn(self, new: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each of these words."""
        learnt = {}
        texts = b" ".join(new).decode()
        if not PLAIN.fullmatch(texts) or self.special.search(texts):
            plain = []
            for word in new:
                text = word.decode()
                if PLAIN.fullmatch(text) and not self.special.search(text):
                    plain.append(word)
                else:
                    learnt[word] = packed(self.whole.encode(text, add_special_tokens=False).ids)
            new, texts = plain, b" ".join(plain).decode()
        if len(self.pieces) > MOST_PIECES:
            self.pieces = {}
        split, pieces = [PIECE.findall(text) for text in texts.lower().split()], self.pieces
        unseen = list({piece for some in split for piece in some if piece not in pieces})
        found = self.parts.encode(" ".join(unseen), add_special_tokens=False)
        ids, ends = packed(found.ids), np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(unseen) + 1)) * 4
        pieces.update(zip(unseen, [ids[start:end] for start, end in zip(ends.tolist(), ends[1:].tolist())]))
        learnt.update(zip(new, [b"".join([pieces[piece] for piece in some]) for some in split]))
        return learnt


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(file: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    return WordEncoder(file)


def forget_words() -> None:
    """Free this worker's encoder and hand its memory back, for whatever runs there next."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        gc.collect()
        hand_back_memory()
