"""Finds e-mail addresses, IP addresses, card and phone numbers in texts.

Fixed patterns find well-formed cases. A linear-chain conditional random field
over the shapes of words finds further ones that are written differently. It is
trained on a small labelled table and decoded by Viterbi's algorithm for a batch
of word stretches at once.

The field looks at stretches of words around those with a digit, an @ or a
dot inside or spelt out; words elsewhere cannot belong to any of these kinds.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.text import texts

KINDS = ("email", "ip", "card", "phone")
#: Tags: 0 is outside; each kind has one for its first word and one for others.
TAGS = 1 + 2 * len(KINDS)

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that may begin inside a run of digits may also begin at its start,
# so looking at the starts of runs only changes nothing but the time it takes.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def well_formed(text: str) -> list[Span]:
    """Spans found by the fixed patterns, by kind and then start; per kind the
    leftmost ones that do not overlap, without those that fail their check."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
                found.append(("ip", m.start(), m.end()))
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


# --- the conditional random field -------------------------------------------

REACH = 3  # words on either side of a telling one
PIECE = 64  # words decoded together; longer runs come in overlapping pieces
MARGIN = 16  # words at a piece's cut ends that the next piece decides
LONGEST_SPAN = 200  # characters beyond which a part takes in no other one
GROUP = 512  # pieces decoded at once, which bounds the memory
FEATURES = 1 << 14
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TELLING = re.compile(r"[0-9@]|(?<![A-Za-z])(?:dot|DOT|Dot)(?![A-Za-z])|[\[(](?:at|AT)[\])]|[A-Za-z]\.[A-Za-z]")
_EDGES = ".,;:!?\"'"

#: A word's number in its text, its start and its end.
Word = tuple[int, int, int]


def shape(word: str) -> str:
    """The word with runs of letters as a or A and runs of digits as their length."""
    plain = re.sub("[^\\W\\d_]+", lambda m: "A" if m.group().isupper() else "a", word)
    return re.sub("[0-9]+", lambda m: f"9{min(len(m.group()), 20)}", plain)


def build(word: str) -> str:
    """What the word is made of: its marks, whether it has letters, and how
    many numbers and digits."""
    numbers = re.findall("[0-9]+", word)
    marks = re.sub(r"\w", "", word.strip(_EDGES))
    return f"{''.join(sorted(set(marks)))} {len(marks) > 1} {re.search('[A-Za-z]', word) is not None} {min(len(numbers), 5)} {min(sum(map(len, numbers)), 20)}"


def _near(text: str) -> Iterator[Word]:
    """The words that lie within ``REACH`` words of a telling one."""
    waiting: deque[Word] = deque(maxlen=REACH)
    left = 0
    for number, found in enumerate(_WORD.finditer(text)):
        word = (number, *found.span())
        if _TELLING.search(found.group()):
            yield from waiting
            waiting.clear()
            left = REACH
            yield word
        elif left:
            left -= 1
            yield word
        else:
            waiting.append(word)


def stretches(text: str) -> Iterator[list[Word]]:
    """Runs of words that the field is to tag. A piece of a long run begins
    with the last 2 * ``MARGIN`` words of the piece before it."""
    piece: list[Word] = []
    for word in _near(text) if _TELLING.search(text) else ():
        if piece and word[0] != piece[-1][0] + 1:
            yield piece
            piece = []
        elif len(piece) == PIECE:
            yield piece
            piece = piece[-2 * MARGIN :]
        piece.append(word)
    if piece:
        yield piece


def _features(text: str, words: Sequence[Word]) -> np.ndarray:
    """Feature numbers of each word: its make-up, shapes and spellings (digits
    as 9) of it and its neighbours, and pairs of shapes."""
    shapes = ["<", *(shape(text[s:e]) for _, s, e in words), ">"]
    spelt = ["<", "<", *(re.sub("[0-9]+", "9", text[s:e].lower().strip(_EDGES)) for _, s, e in words), ">", ">"]
    rows = []
    for i in range(1, len(words) + 1):
        before, here, after = shapes[i - 1 : i + 2]
        named = ("h" + here, "b" + before, "n" + after, "p" + before + " " + here, "s" + here + " " + after)
        made = build(text[words[i - 1][1] : words[i - 1][2]])
        named += tuple(f"{k}w{word}" for k, word in enumerate(spelt[i - 1 : i + 4]))
        named += ("m" + made, "k" + made.rsplit(" ", 1)[0], "l" + made.rsplit(" ", 2)[0])
        rows.append([zlib.crc32(name.encode("utf-8", "replace")) % FEATURES for name in named])
    return np.array(rows, dtype=np.int64)


def _padded(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    out = np.full((len(rows), lengths.max(), rows[0].shape[1]), FEATURES, dtype=np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out, lengths


@dataclass(frozen=True)
class ChainField:
    """Weights of word features per tag, and of one tag after another."""

    emit: np.ndarray
    follow: np.ndarray

    def tags(self, rows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The likeliest tags of each stretch, all stretches at once."""
        if not rows:
            return []
        features, lengths = _padded(rows)
        scores = self.emit[features].sum(axis=2)
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            through = best[:, :, None] + self.follow
            back.append(through.argmax(axis=1))
            ahead = through.max(axis=1) + scores[:, t]
            best = np.where((t < lengths)[:, None], ahead, best)
        tags = np.zeros((len(rows), scores.shape[1]), dtype=np.int64)
        now, each = best.argmax(axis=1), np.arange(len(rows))
        for t in range(scores.shape[1] - 1, -1, -1):
            tags[:, t] = now
            if t:
                now = np.where(t < lengths, back[t - 1][each, now], now)
        return [tags[i, :n] for i, n in enumerate(lengths)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_field(labelled: Sequence[tuple[str, Sequence[Span]]], rounds: int = 250, rate: float = 0.2, decay: float = 1e-5) -> ChainField:
    """Fits the field to texts with known spans by gradient steps on the log
    likelihood. Without any stretch to learn from it never tags anything."""
    rows, answers = [], []
    for text, spans in labelled:
        for words in stretches(text):
            tags = np.zeros(len(words), dtype=np.int64)
            for kind, start, end in spans:
                inside = [i for i, (_, s, e) in enumerate(words) if s < end and e > start]
                tags[inside] = 2 + 2 * KINDS.index(kind)
                tags[inside[:1]] = 1 + 2 * KINDS.index(kind)
            rows.append(_features(text, words))
            answers.append(tags)
    emit, follow = np.zeros((FEATURES + 1, TAGS)), np.zeros((TAGS, TAGS))
    if not rows:
        return ChainField(emit, follow)
    features, lengths = _padded(rows)
    n, longest, _ = features.shape
    truth = np.zeros((n, longest), dtype=np.int64)
    for i, tags in enumerate(answers):
        truth[i, : len(tags)] = tags
    valid = np.arange(longest) < lengths[:, None]
    square = [np.zeros_like(emit), np.zeros_like(follow)]
    for _ in range(rounds):
        scores = emit[features].sum(axis=2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = _log_sum(ahead[:, t - 1, :, None] + follow, 1) + scores[:, t]
            ahead[:, t] = np.where(valid[:, t, None], step, ahead[:, t - 1])
        total = _log_sum(ahead[:, -1], 1)
        move = np.zeros_like(follow)
        for t in range(longest - 2, -1, -1):
            coming = scores[:, t + 1] + behind[:, t + 1]
            more = valid[:, t + 1]
            behind[:, t] = np.where(more[:, None], _log_sum(follow + coming[:, None, :], 2), 0.0)
            pairs = np.exp(ahead[:, t, :, None] + follow + coming[:, None, :] - total[:, None, None])
            move -= pairs[more].sum(axis=0)
            np.add.at(move, (truth[more, t], truth[more, t + 1]), 1.0)
        error = -np.exp(ahead + behind - total[:, None, None])
        error[np.arange(n)[:, None], np.arange(longest), truth] += 1.0
        error[~valid] = 0.0
        gain = np.zeros_like(emit)
        for k in range(features.shape[2]):
            np.add.at(gain, features[:, :, k].ravel(), error.reshape(-1, TAGS))
        for weights, gradient, seen in ((emit, gain, square[0]), (follow, move, square[1])):
            gradient = gradient / n - decay * weights
            seen += gradient**2
            weights += rate * gradient / (np.sqrt(seen) + 1e-8)
        emit[FEATURES] = 0.0
    return ChainField(emit, follow)


def _plausible(kind: str, part: str) -> bool:
    """Whether a span that the field found can be of its kind."""
    numbers = re.findall("[0-9]+", part)
    digits = "".join(numbers)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "ip":
        return part.count(":") >= 2 or (len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers))
    return re.search(r"@|\bat\b", part, re.IGNORECASE) is not None and re.search(r"\.|\bdot\b", part, re.IGNORECASE) is not None


def _joined(text: str, tagged: dict[int, tuple[int, int, int]]) -> Iterator[Span]:
    """Spans of neighbouring tagged words, without punctuation at their ends.
    A part that cannot stand alone takes in the next one of its kind."""
    numbers = sorted(tagged)
    i = 0
    while i < len(numbers):
        tag, start, end = tagged[numbers[i]]
        kind = (tag - 1) // 2
        i += 1
        while i < len(numbers) and numbers[i] == numbers[i - 1] + 1 and (tagged[numbers[i]][0] - 1) // 2 == kind:
            if tagged[numbers[i]][0] % 2 and (end - start > LONGEST_SPAN or _plausible(KINDS[kind], text[start:end])):
                break
            end = tagged[numbers[i]][2]
            i += 1
        part = text[start:end]
        start += len(part) - len(part.lstrip(_EDGES))
        end -= len(part) - len(part.rstrip(_EDGES))
        if start < end and _plausible(KINDS[kind], text[start:end]):
            yield KINDS[kind], start, end


def further(field: ChainField, documents: Sequence[str], known: Sequence[Sequence[Span]]) -> list[list[Span]]:
    """Spans that the field finds beside the known ones, for each text."""
    tagged: list[dict[int, tuple[int, int, int]]] = [{} for _ in documents]
    reached = [-1] * len(documents)
    pieces = ((d, words) for d, text in enumerate(documents) for words in stretches(text))
    while group := list(islice(pieces, GROUP)):
        for (d, words), tags in zip(group, field.tags([_features(documents[d], words) for d, words in group])):
            skipped = MARGIN if words[0][0] <= reached[d] else 0
            reached[d] = words[-1][0]
            for (number, start, end), tag in zip(words[skipped:], tags[skipped:].tolist()):
                tagged[d].pop(number, None)
                if tag:
                    tagged[d][number] = (tag, start, end)
    out = []
    for text, words, certain in zip(documents, tagged, known):
        taken = sorted((start, end) for _, start, end in certain)
        starts = [start for start, _ in taken]
        highest = list(accumulate((end for _, end in taken), max))

        def free(span: Span) -> bool:
            before = bisect_left(starts, span[2])
            return not before or highest[before - 1] <= span[1]

        out.append([span for span in _joined(text, words) if free(span)])
    return out


def examples() -> list[tuple[str, list[Span]]]:
    """The labelled table that comes with the library: invented sentences with
    personal data in unusual spellings, and others with lookalikes."""
    table = files("strata.llm").joinpath("personal_data_examples.txt").read_text("utf-8")
    return [_labelled(line) for line in table.splitlines()]


def _labelled(line: str) -> tuple[str, list[Span]]:
    """Text and spans of a line that marks them as ``{kind text}``."""
    text, spans = "", []
    for plain, kind, part in re.findall(r"([^{]*)(?:\{(\w+) ([^}]*)\})?", line):
        text += plain
        if kind:
            spans.append((kind, len(text), len(text) + len(part)))
        text += part
    return text, spans


def personal_data(text: Column, field: ChainField) -> Column:
    """Array of spans in each text: ``kind``, ``start``, ``end`` (code points,
    end exclusive) and ``certain`` (found by a fixed pattern), ordered as in
    ``KINDS`` and then by start. Null and empty texts have none."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))
        for batch in batches:
            documents = [data.decode("utf-8", "replace") for data in texts(batch)]
            known = [well_formed(text) for text in documents]
            rows = []
            for certain, more in zip(known, further(field, documents, known)):
                spans = [(*s, True) for s in certain] + [(*s, False) for s in more]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "certain"), s)) for s in spans])
            yield pa.array(rows, type=kind)

    return arrow_udf(run, "array<struct<kind string, start long, end long, certain boolean>>")(text)
