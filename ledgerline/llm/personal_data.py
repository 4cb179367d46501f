"""Finding personal data: exact patterns first, then a semi-Markov model for other spellings.

The patterns find e-mail addresses, IPv4 addresses, card and phone numbers in
their usual form, and what they find always stands.  A semi-Markov conditional
random field then reads the tokens around remaining digits, at-signs and the
word "at" before a host.  It
scores whole segments, by the shape of their digit groups, check digits,
separators and neighbouring words, and dynamic programming over segments of up
to ``LONGEST`` tokens chooses borders and kinds together.

The model is trained on what the patterns find in a bounded sample of texts,
each also rewritten in forms the patterns miss (``name at host dot org``, a
number without its plus sign), and on numbers that are no personal data.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
LONGEST = 32
#: Texts with personal data or numbers that the model learns from, at most.
TRAINING_TEXTS = 400
CONTEXT = 3

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Letters, digits or one mark; digits run together with letters are a word.
TOKEN = re.compile(r"[0-9]++(?![^\W\d_])|[^\W_]+|[^\s]")

MARKED = re.compile(r"[0-9]+|@")
#: "at" or "@", in brackets or not, and a host whose parts are joined by "." or "dot"; no host starts with an article ("at the dot").
HOST = re.compile(
    r"(?:@|[aA][tT](?<![^\W_]..)(?![^\W_])\s?[\])}>]?)\s*(?!(?:the|an?|this|that|each|every)\s)[A-Za-z0-9-]++"
    r"(?:(?:\.|\s*[\[({<]?\s?[dD][oO][tT](?<![^\W_]...)(?![^\W_])\s?[\])}>]?\s*)[A-Za-z0-9-]+)+"
)
#: Characters read on either side of a digit, at-sign or spelt-out address, whose own name is always read whole.
REACH = 40
#: Characters of a text that the model may learn from, in a window placed by the text's hash.
LEARNT_CHARACTERS = 20_000

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        twice = int(digit) * (1 + k % 2)
        total += twice - 9 * (twice > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def pattern_spans(text: str) -> list[Span]:
    """All matches of the four patterns, by start and kind; matches of different kinds may overlap."""
    spans: list[Span] = []
    at, since = text.find("@"), 0
    while at >= 0:
        start = since + len(text[since:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append((start, 0, found.end()))
        since = found.end() if found else at + 1
        at = text.find("@", since)
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def segment_features(tokens: list[str], start: int, end: int) -> list[str]:
    """What a whole segment looks like, and the words beside it."""
    inside = tokens[start:end]
    groups = [len(t) for t in inside if t.isdigit()]
    letters = [t for t in inside if t.isalnum() and not t.isdigit()]
    digits = "".join(t for t in inside if t.isdigit())
    lower = {t.lower() for t in letters}
    host = "@" in inside or "at" in lower
    # in an address, marks that join the parts of a name tell nothing
    marks = "".join(sorted({t for t in inside if not t.isalnum()} - set("._%+-" if host else "")))[:6]
    features = [
        "groups " + "-".join(map(str, groups[:6])), f"digits {len(digits)}", "marks " + marks, f"words {min(len(letters), 6)}",
        f"host {host and ('.' in inside or 'dot' in lower)} at-sign {'@' in inside}",
        f"ends {_kind(inside[0])} {_kind(inside[-1])}",
    ]
    if host:  # the order of names and joints, each run of names with the same joint once
        order = "".join("@" if t == "@" or t.lower() == "at" else "." if t in "._%+-" or t.lower() == "dot" else "w" if t.isalnum() else "" for t in inside)
        features.append("order " + re.sub(r"w(?:\.w)+", "w.w", order))
    if len(digits) >= 14:
        features.append(f"check digit {luhn(digits)}")
    if len(groups) == 4:
        features.append(f"bytes {all(int(t) < 256 for t in inside if t.isdigit() and len(t) < 4) and max(groups) < 4}")
    return features + [f"before {_kind(tokens[start - 1]) if start else ''}", f"after {_kind(tokens[end]) if end < len(tokens) else ''}"]


def _kind(token: str) -> str:
    return "number" if token.isdigit() else "word" if token.isalnum() else token


Segment = tuple[int, int, tuple[int, ...], list[str]]  # first token, token after the last, possible kinds, features


def candidate_segments(tokens: list[str]) -> list[list[Segment]]:
    """Segments that can be personal data, by the token after their last.

    That is an address around an at-sign, or a number of 4 to 19 digits from end to end.
    """
    digits = [0, *accumulate(len(t) if t.isdigit() else 0 for t in tokens)]
    hosts = [0, *accumulate(t == "@" or t.lower() == "at" for t in tokens)]
    words = [0, *accumulate(t.isalnum() and not t.isdigit() for t in tokens)]
    opens = [t.isdigit() or t in "+(" for t in tokens]
    found: list[list[Segment]] = [[]]
    for end in range(1, len(tokens) + 1):
        here = []
        number_ends, word_ends = tokens[end - 1].isdigit(), tokens[end - 1].isalnum()
        for start in range(max(0, end - LONGEST), end):
            address = word_ends and hosts[end] > hosts[start] and tokens[start].isalnum()
            if address or (number_ends and opens[start] and words[end] == words[start] and 4 <= digits[end] - digits[start] <= 19):
                here.append((start, end, (0,) if address else (1, 2, 3), segment_features(tokens, start, end)))
        found.append(here)
    return found


def _add_logs(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class SemiMarkovField:
    """Weights of features per kind; a token outside all segments scores nothing."""

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = {}

    def score(self, kind: int, features: list[str], unknown: float) -> float:
        return sum([self.weights.get((kind, f), unknown) for f in features])

    def decode(self, tokens: list[str]) -> list[Span]:
        """The best segments ``(first token, kind, token after the last)`` over all ways to cut."""
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)]
        for end, segments in enumerate(candidate_segments(tokens)[1:], 1):
            choice = (best[end - 1][0], end - 1, -1)
            for start, _, kinds, features in segments:
                for kind in kinds:
                    score = best[start][0] + self.score(kind, features, unknown=-0.5)
                    if score > choice[0]:
                        choice = (score, start, kind)
            best.append(choice)
        spans, end = [], len(tokens)
        while end:
            _, start, kind = best[end]
            if kind >= 0:
                spans.append((start, kind, end))
            end = start
        return spans[::-1]

    def learn(self, examples: list[tuple[list[str], list[Span]]], rounds: int = 5, rate: float = 0.3) -> None:
        """Raise the conditional likelihood of the right segments, one example at a time.

        Its gradient is what the right segments hold of a feature less what all
        ways to cut hold of it on average, which sums over both directions give.
        """
        prepared = [(candidate_segments(tokens), set(right)) for tokens, right in examples]
        order = random.Random(0)
        for step in range(rounds):
            order.shuffle(prepared)
            for by_end, right in prepared:
                scored = [(s, e, k, f, self.score(k, f, unknown=0.0)) for segments in by_end for s, e, kinds, f in segments for k in kinds]
                n = len(by_end) - 1
                ending, starting = defaultdict(list), defaultdict(list)
                for segment in scored:
                    ending[segment[1]].append(segment)
                    starting[segment[0]].append(segment)
                upto, since = [0.0] * (n + 1), [0.0] * (n + 1)
                for at in range(1, n + 1):
                    upto[at] = _add_logs([upto[at - 1], *(upto[s] + score for s, _, _, _, score in ending[at])])
                for at in range(n - 1, -1, -1):
                    since[at] = _add_logs([since[at + 1], *(since[e] + score for _, e, _, _, score in starting[at])])
                for s, e, k, features, score in scored:
                    change = ((s, k, e) in right) - math.exp(upto[s] + score + since[e] - upto[n])
                    if abs(change) > 1e-3:
                        for f in features:
                            self.weights[k, f] = self.weights.get((k, f), 0.0) + rate / (1 + step) * change


def _windows(text: str) -> Iterator[list[re.Match]]:
    """Runs of tokens around digits, at-signs and hosts, with up to ``CONTEXT`` tokens on either side."""
    marks = [(m.start(), m.end()) for m in MARKED.finditer(text)]
    for m in HOST.finditer(text):
        reach = REACH
        while True:  # a name longer than what was read goes on before it
            since = max(0, m.start() - reach)
            before = text[since : m.start()].rstrip(" [({<").rstrip(LOCAL_PART)
            if before or not since:
                break
            reach *= 2
        marks.append((since + len(before), m.end()))
    marks.sort()
    upto = 0
    while upto < len(marks):
        start, end = marks[upto]
        upto += 1
        while upto < len(marks) and marks[upto][0] - end <= REACH:
            end = max(end, marks[upto][1])
            upto += 1
        tokens = list(TOKEN.finditer(text, max(0, start - REACH), min(len(text), end + REACH)))
        before = sum(t.end() <= start for t in tokens)
        after = sum(t.start() >= end for t in tokens)
        yield tokens[max(0, before - CONTEXT) : len(tokens) - max(0, after - CONTEXT)]


def _rewritten(kind: int, found: str) -> list[str]:
    """The same datum in spellings that the patterns miss."""
    if kind == 0:
        name, host = found.split("@")
        low, dashed = name.replace(".", "_"), name.replace(".", "-")
        spelt = [f"{name} at {host.replace('.', ' dot ')}", f"{low} (at) {host}", f"{dashed}[at]{host.replace('.', '[dot]')}", f"{name} @ {host}"]
        return [*spelt, f"{low}-{name} (at) {host.replace('.', ' (dot) ')}"]
    if kind == 1:
        return [found.replace(".", "[.]"), found.replace(".", " . ")]
    digits = _digits(found)
    if kind == 2:
        groups = [digits[k : k + 4] for k in range(0, len(digits), 4)]
        return [".".join(groups), "/".join(groups), " - ".join(groups)]
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}"]


def learn_model(texts: list[str]) -> SemiMarkovField:
    """A model from texts with personal data, by the patterns' findings and their rewritten forms."""
    examples = []
    pick = random.Random(1)
    for text in texts:
        spans = pattern_spans(text)
        for start, kind, end in spans[:4]:
            # the context ends at other data, which would count as none here
            left = text[max([start - 40, 0, *(b for _, _, b in spans if b <= start)]) : start]
            right = text[end : min([end + 40, *(a for a, _, _ in spans if a >= end)])]
            for form in [text[start:end], *_rewritten(kind, text[start:end])]:
                before, after = ("", "") if pick.random() < 0.2 else (left, right)  # some data stand alone
                tokens = list(TOKEN.finditer(before + form + after))
                inside = [k for k, t in enumerate(tokens) if len(before) <= t.start() < len(before) + len(form)]
                if inside and len(inside) <= LONGEST:
                    examples.append(([t[0] for t in tokens], [(inside[0], kind, inside[-1] + 1)]))
            number = pick.choice([str(pick.randrange(10 ** pick.randint(1, 9))), f"{pick.randrange(99)}.{pick.randrange(99)}", f"{pick.randrange(1900, 2030)}-{pick.randrange(1, 13):02}-{pick.randrange(1, 29):02}", f"{pick.getrandbits(70):x}", "at", f"{pick.randrange(99)} at {pick.randrange(99)}"])
            examples.append(([t[0] for t in TOKEN.finditer(left + number + right)], []))
    pick.shuffle(examples)
    model = SemiMarkovField()
    model.learn(examples[: 4 * TRAINING_TEXTS])
    return model


def all_spans(text: str, base: list[Span], model: SemiMarkovField) -> list[Span]:
    """The patterns' spans and those the model adds beside them."""
    added = []
    starts, ends = [], []  # what the patterns cover, as stretches apart from each other
    for start, _, end in base:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for run in _windows(text):
        parts: list[list[re.Match]] = [[]]
        for token in run:  # a window ends where a pattern's span begins
            k = bisect_left(starts, token.end()) - 1
            if k >= 0 and token.start() < ends[k]:
                parts.append([])
            else:
                parts[-1].append(token)
        for part in parts:
            if any(t[0] in ("@", "at", "At", "AT") or t[0].isdigit() for t in part):
                added += [(part[a].start(), kind, part[b - 1].end()) for a, kind, b in model.decode([t[0] for t in part])]
    return sorted(set(base) | set(added))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"


def _find(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 8 << 20):
            rows = []
            for text in batch["text"].to_pylist():
                if not text or ("@" not in text and not DIGIT.search(text) and not HOST.search(text)):
                    rows.append((0, 0, 0, 0, "", ""))
                    continue
                base = pattern_spans(text)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                rows.append((*counts, written(base), written(all_spans(text, base, shared.value))))
            columns = [pa.array(c, type=pa.int64() if k < len(KINDS) else pa.string()) for k, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], names=[x.split()[0] for x in FOUND.split(", ")])

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """E-mail addresses, IPv4 addresses, card and phone numbers in each text.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id``, how many spans
    the patterns find of each kind (``n_email, n_ip, n_card, n_phone``), those
    spans (``base_spans``) and all spans with the model's (``spans``), each
    written ``kind:start:end`` in code points, by start and kind, joined by
    commas.  A null text has none.  Repeated rows and null ids are read like others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = texts.where(F.col("text").rlike("@|[0-9]{3}")).withColumn("order", F.xxhash64("text"))
    window = 1 + F.pmod("order", F.greatest(F.length("text") - LEARNT_CHARACTERS, F.lit(1)))
    marked = marked.select("order", F.substring("text", window.cast("int"), F.lit(LEARNT_CHARACTERS)).alias("text"))
    # one text for each remainder of the hash, chosen by the hashes alone: the driver gets TRAINING_TEXTS rows from any number of tasks
    chosen = marked.groupBy(F.pmod("order", F.lit(TRAINING_TEXTS))).agg(F.min("order").alias("order")).select("order")
    drawn = marked.join(F.broadcast(chosen), "order").groupBy("order").agg(F.min("text").alias("text"))
    sample = [r.text for r in sorted(drawn.collect())]
    shared = docs.sparkSession.sparkContext.broadcast(learn_model(sample))
    return texts.mapInArrow(_find(shared), FOUND)
