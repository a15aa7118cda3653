"""Finding and masking personal data in whole texts.

Plain patterns with their checks give e-mail addresses, IP addresses, card numbers and phone numbers.
They read digits greedily, so numbers that stand next to each other, or in unusual groups, escape them.
A semi-Markov conditional random field finds those. It takes a run of digit groups, scores every
stretch of up to ``MOST_GROUPS`` groups as a whole (its digits, separators and check digits) for every
type, and chooses the best set of stretches and types together by dynamic programming.

The field is trained on number runs of the corpus itself, with the patterns' findings as the truth, and
on copies of them with a changed digit or part that makes them invalid.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone")
#: Types that the random field gives; numbers into KINDS.
FIELD_KINDS = (1, 2, 3)
MOST_GROUPS = 8
#: Number runs that the field is trained on, the first in the order of a hash.
TRAINING_RUNS = 1500
TRAINING_PASSES = 12

#: Digit groups with up to three separators between them, the same in Java and Python.
NUMBER_RUN = r"\+?\(?[0-9]++(?:[ ().-]{1,3}[0-9]++)*+"
_RUN = re.compile(NUMBER_RUN)
_GROUP = re.compile(r"\+?\(?[0-9]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]  # start, number of the kind, end


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _MAILBOX:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find and their checks confirm, by start, then kind."""
    found = list(_emails(text)) if "@" in text else []
    if re.search("[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = _NOT_DIGIT.sub("", m[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            phones = (m for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15)
            found += [(m.start(), 3, m.end()) for m in phones]
    return sorted(found)


def _features(stretch: str) -> np.ndarray:
    """What can be said of a stretch as a whole."""
    digits = _NOT_DIGIT.sub("", stretch)
    n = len(digits)
    groups = re.findall("[0-9]+", stretch)
    between = set(_NOT_DIGIT.findall(stretch.lstrip("+(")))
    return np.array(
        [
            1,
            14 <= n <= 19,
            14 <= n <= 19 and passes_luhn(digits),
            _is_ip(stretch),
            stretch[0] == "+",
            10 <= n <= 15,
            stretch[0] == "+" and 10 <= n <= 15,
            "(" in stretch,
            len(groups) == 1,
            len(between) <= 1,
            between == {"."},
            len({len(g) for g in groups}) == 1,
        ],
        float,
    )


N_FEATURES = len(_features("0"))


def _stretches(run: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of groups, and each stretch as first group, group after the last, start and end."""
    groups = [m.span() for m in _GROUP.finditer(run)]
    sizes = np.cumsum([0] + [b - a for a, b in groups])
    found = []
    for i in range(len(groups)):
        for j in range(i + 1, min(i + MOST_GROUPS, len(groups)) + 1):
            if sizes[j] - sizes[i] > 21:
                break
            if sizes[j] - sizes[i] >= 4:
                found.append((i, j, groups[i][0], groups[j - 1][1]))
    return len(groups), found


def best_spans(run: str, weights: np.ndarray) -> list[Span]:
    """The best-scored set of stretches that do not overlap, with their types."""
    n, stretches = _stretches(run)
    ending: dict[int, list[tuple[int, float, Span]]] = {}
    for i, j, start, end in stretches:
        scores = weights @ _features(run[start:end])
        kind = int(scores.argmax())
        if scores[kind] > 0:
            ending.setdefault(j, []).append((i, float(scores[kind]), (start, FIELD_KINDS[kind], end)))
    best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)]
    for j in range(1, n + 1):
        options = [(best[i][0] + score, i, span) for i, score, span in ending.get(j, [])]
        best.append(max([(best[j - 1][0], j - 1, None), *options], key=lambda option: option[0]))
    spans, j = [], n
    while j:
        _, before, span = best[j]
        if span:
            spans.append(span)
        j = before
    return spans[::-1]


def _invalid_copies(run: str, truth: list[Span]) -> Iterator[str]:
    """Near misses: a card number whose last digit is wrong, an IP address with too large a part."""
    if len(truth) == 1 and truth[0][0] == 0 and truth[0][2] == len(run):
        if truth[0][1] == 2:
            yield run[:-1] + str((int(run[-1]) + 1) % 10)
        if truth[0][1] == 1:
            yield "9" + run.partition(".")[0].zfill(2)[-2:] + "." + run.partition(".")[2]


def train_field(runs: list[str]) -> np.ndarray:
    """Weights (type, feature) that make the patterns' reading of the runs likeliest."""
    examples = []
    for run in runs:
        truth = [s for s in pattern_spans(run) if s[1] in FIELD_KINDS]
        apart = all(a[2] <= b[0] for a, b in zip(truth, truth[1:]))
        if apart and (truth or len(_NOT_DIGIT.sub("", run)) < 14):  # long runs without a finding may hold several
            examples.append((run, truth))
            examples.extend((copy, []) for copy in _invalid_copies(run, truth) if not pattern_spans(copy))
    prepared = []
    for run, truth in examples:
        n, stretches = _stretches(run)
        if stretches and n <= 4 * MOST_GROUPS:
            table = np.array([_features(run[a:b]) for _, _, a, b in stretches])
            right = np.zeros((len(stretches), len(FIELD_KINDS)))
            for row, (_, _, a, b) in enumerate(stretches):
                for kind, name in enumerate(FIELD_KINDS):
                    right[row, kind] = (a, name, b) in truth
            prepared.append((n, stretches, table, right))
    weights = np.zeros((len(FIELD_KINDS), N_FEATURES))
    squares = np.full_like(weights, 1e-6)
    for _ in range(TRAINING_PASSES):
        for n, stretches, table, right in prepared:
            odds = np.exp(np.clip(table @ weights.T, -30, 30))
            forward, backward = np.ones(n + 1), np.ones(n + 1)
            totals = odds.sum(axis=1)
            by_end = sorted(range(len(stretches)), key=lambda s: stretches[s][1])
            at = 0
            for j in range(1, n + 1):
                forward[j] = forward[j - 1]
                while at < len(by_end) and stretches[by_end[at]][1] == j:
                    forward[j] += forward[stretches[by_end[at]][0]] * totals[by_end[at]]
                    at += 1
            at = len(stretches) - 1  # stretches are ordered by their first group
            for i in range(n - 1, -1, -1):
                backward[i] = backward[i + 1]
                while at >= 0 and stretches[at][0] == i:
                    backward[i] += backward[stretches[at][1]] * totals[at]
                    at -= 1
            outside = np.array([forward[i] * backward[j] for i, j, _, _ in stretches]) / forward[n]
            gradient = (odds * outside[:, None] - right).T @ table + 1e-4 * weights
            squares += gradient**2
            weights -= 0.5 * gradient / np.sqrt(squares)
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those that the random field adds, which overlap none of them."""
    base = pattern_spans(text)
    added = []
    taken = sorted((a, b) for a, _, b in base)
    at = 0
    for m in _RUN.finditer(text) if re.search("[0-9]{2}", text) else ():
        if m.end() - m.start() < 7:
            continue
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        near = [span for span in taken[at : at + 2 * len(m[0])] if span[0] < m.end()]
        if any(a <= m.start() and m.end() <= b for a, b in near):
            continue
        for a, kind, b in best_spans(m[0], weights):
            span = (a + m.start(), kind, b + m.start())
            if all(span[2] <= x or y <= span[0] for x, y in near):
                added.append(span)
    return base, added


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts.append(f"{text[done:start]}[{KINDS[kind]}]")
        done = max(done, end)
    return "".join(parts) + text[done:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _field_of(docs: DataFrame, text_col: str) -> np.ndarray:
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(NUMBER_RUN), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run").between(7, 80)).distinct()
    return train_field([row["run"] for row in runs.orderBy(F.xxhash64("run"), "run").limit(TRAINING_RUNS).collect()])


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_email, n_ip, n_card, n_phone, base_spans and spans.

    A span is ``kind:start:end`` in characters, end exclusive; spans are ordered by start, then kind,
    and joined by commas. The counts and base_spans are those of the patterns, spans has the random
    field's as well. Null and empty texts hold nothing; null and repeated ids pass through. An empty
    table gives an empty result.
    """
    weights = _field_of(docs, text_col)
    schema = ", ".join([*(f"n_{kind} long" for kind in KINDS), "base_spans string, spans string"])

    @pandas_udf(schema)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, added = all_spans(text, weights)
            kinds = [kind for _, kind, _ in base]
            rows.append((*map(kinds.count, range(len(KINDS))), _listed(base), _listed(base + added)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_spans", "spans"])

    return docs.select(id_col, found(_text(text_col)).alias("_found")).select(id_col, "_found.*")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in its texts replaced by the kind in brackets.

    Null texts stay null; other columns stay as they are.
    """
    weights = _field_of(docs, text_col)
    mask: Callable = pandas_udf(
        lambda texts: texts.map(lambda t: None if t is None else masked(t, sum(all_spans(t, weights), []))), "string"
    )
    return docs.withColumn(text_col, mask(text_col))
