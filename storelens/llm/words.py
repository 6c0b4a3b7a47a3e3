"""Split Arrow batches of text into words, each distinct word handled once.

Text repeats its words, so whatever is computed per word (token ids, hashes,
vocabulary numbers) is computed for the distinct words of a batch and gathered
for the rest with numpy.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` whose ``column`` holds about ``most``
    bytes each; a longer value forms a range of its own."""
    ends = np.cumsum(byte_lengths(batch.column(column)))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and each text's start in them
    (one more entry than texts).  Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(text_bytes(texts)[1])


LETTER, DIGIT, MARK, SPACE, OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    """What each ASCII byte is; the lead bytes of Latin letters count as letters."""
    kinds = np.full(256, OTHER, np.uint8)
    for byte in range(0x21, 0x7F):
        kinds[byte] = LETTER if chr(byte).isalpha() else DIGIT if chr(byte).isdigit() else MARK
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    kinds[0xC3:0xCA] = LETTER
    return kinds


BYTE_KINDS = _byte_kinds()


def _word_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words begin: a change between letters, digits and marks, and the
    white space before a word.

    An apostrophe stays with the letters after it, white space with what
    follows it (but for a single line end), and characters outside ASCII and
    the Latin letters with both neighbours.
    """
    if not len(raw):
        return np.empty(0, np.int64)
    kinds = BYTE_KINDS[raw]
    second = np.flatnonzero((raw[:-1] >= 0xC3) & (raw[:-1] <= 0xC9)) + 1
    # The signs for times and divided by, and the dotted capital I, which is no
    # single letter in lower case.
    sign = (raw[second - 1] == 0xC3) & np.isin(raw[second], (0x97, 0xB7)) | (raw[second - 1] == 0xC4) & (raw[second] == 0xB0)
    kinds[second] = np.where(sign, OTHER, LETTER)
    kinds[second[sign] - 1] = OTHER
    before, here = kinds[:-1], kinds[1:]
    cut = (before != here) & (before < SPACE) & (here != OTHER)
    cut &= ~((raw[:-1] == 0x27) & (here == LETTER))
    cut[1:] |= (raw[1:-1] == 0x0A) & (kinds[:-2] < SPACE) & (here[1:] < SPACE)
    marks = np.zeros(len(raw), bool)
    marks[1:] = cut
    marks[starts[:-1][starts[:-1] < starts[1:]]] = True
    return np.flatnonzero(marks)


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """``(codes, words, bounds)``: text ``i`` is the concatenation of
    ``words[c]`` for ``c`` in ``codes[bounds[i]:bounds[i + 1]]``.

    A word keeps the white space before it.
    """
    raw, starts = text_bytes(texts)
    cuts = _word_starts(raw, starts)
    if not len(cuts):
        return np.empty(0, np.int64), [], np.zeros(len(starts), np.int64)
    ends = np.append(cuts, len(raw))
    pieces = pa.LargeStringArray.from_buffers(
        len(cuts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw)))
    encoded = pieces.dictionary_encode()
    return (encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            np.searchsorted(cuts, starts))


def gather(codes: np.ndarray, values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the value lists of ``codes``; list ``c`` is
    ``values[ends[c]:ends[c + 1]]``.  Also returns where each code's list starts."""
    counts = np.diff(ends)[codes]
    at = np.concatenate(([0], np.cumsum(counts)))
    index = np.arange(at[-1]) + np.repeat(ends[codes] - at[:-1], counts)
    return values[index], at


class WordMap:
    """Per-word lists of numbers, remembered from batch to batch.

    ``compute`` maps a list of words to their lists.  The memory is emptied
    when it holds ``remember`` words, so it stays bounded on any corpus.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], remember: int = 1_000_000):
        self.compute, self.remember = compute, remember
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' numbers on end, and each text's start among them."""
        codes, words, bounds = split_words(texts)
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.remember:
            self.known, new = {}, words
        for word, found in zip(new, self.compute(new)):
            self.known[word] = array("I", found).tobytes()
        lists = [self.known[w] for w in words]
        values = np.frombuffer(b"".join(lists), np.uint32)
        ends = np.cumsum([0, *map(len, lists)]) // 4
        flat, at = gather(codes, values, ends)
        return flat, at[bounds]


class TokenMap(WordMap):
    """A word map for texts in which some ``marks`` are tokens of their own.

    Such a mark is made of several words, so texts that may hold one go whole
    to ``encode``, one at a time.  Case is ignored, as a tokenizer may change it.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], encode: Callable[[str], list[int]], marks: list[str]):
        super().__init__(compute)
        self.encode, self.marks = encode, "|".join(map(re.escape, marks))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.match_substring_regex(texts, self.marks, ignore_case=True).fill_null(False) if self.marks else None
        if marked is None or not marked.true_count:
            return super().__call__(texts)
        flat, bounds = super().__call__(pc.if_else(marked, pa.scalar("", texts.type), texts))
        ids = [np.array(self.encode(t.as_py()), np.uint32) for t in texts.filter(marked)]
        sizes = np.zeros(len(texts), np.int64)
        sizes[marked.to_numpy(zero_copy_only=False)] = [len(i) for i in ids]
        return (np.insert(flat, np.repeat(bounds[:-1], sizes), np.concatenate(ids)),
                bounds + np.concatenate(([0], np.cumsum(sizes))))


#: Words per call of a tokenizer, and per line that such a call gets.
CALL_WORDS, LINE_WORDS = 20_000, 200


@lru_cache(maxsize=2)
def token_map(tokenizer_path: str) -> TokenMap:
    """Token ids by the tokenizers library, without special tokens.

    For tokenizers that split text at white space before they look for
    tokens, as byte-level and word-end BPE do: a word's ids then do not depend
    on its neighbours.  A Python process keeps its map from task to task.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)

    def encode(texts: list[str]) -> list:
        return tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def compute(words: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(words), CALL_WORDS):
            part = words[at:at + CALL_WORDS]
            found: dict[str, list[int]] = {}
            # Plain words stand in lines of many, which costs half as much.
            plain = [w for w in part if w[0] == " " and w[1:].isalpha()]
            lines = [plain[i:i + LINE_WORDS] for i in range(0, len(plain), LINE_WORDS)]
            for line, encoded in zip(lines, encode(["".join(line) for line in lines])):
                ids, numbers = encoded.ids, encoded.word_ids
                if numbers and numbers[-1] == len(line) - 1:
                    starts = [i for i, n in enumerate(numbers) if not i or n != numbers[i - 1]]
                    for word, a, b in zip(line, starts, [*starts[1:], len(ids)]):
                        found[word] = ids[a:b]
            rest = [w for w in part if w not in found]
            found.update(zip(rest, (x.ids for x in encode(rest))))
            yield from (found[w] for w in part)

    return TokenMap(compute, lambda text: encode([text])[0].ids,
                    [t.content for t in tokenizer.get_added_tokens_decoder().values()])
