"""Personal data found by a semi-Markov conditional random field.

Only a text around digits, an at sign or a spelled-out one can hold an entity,
so each text is cut to such regions first. In a region every run of tokens up
to ``MAX_TOKENS`` long is a candidate segment; it is scored as a whole (digit
groups, separators, check digits, neighbours) for every type, and dynamic
programming picks the best split of the region into typed segments and plain
tokens. Spans that match an exact pattern with its check are pinned: they are
always kept, and the decoder finds others of every kind around them. Those are
local phone numbers, addresses with a spelled-out at sign, and what a pattern
runs past, such as a card number followed by other digits.

The weights are trained here, by the gradient of the exact log-likelihood, on
sentences made from entity formats and look-alikes such as dates and prices.

Defined results: null and empty texts have no spans; offsets are code points,
ends exclusive; every row is judged by its text alone, so repeated rows get
equal results and other columns don't matter.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = ("email", "ip", "card", "phone")
FOUND = ("local_phone", "spelled_email")
KINDS = (*EXACT, *FOUND)
#: Tokens of the longest entity: an address of dotted names and hosts, spelled out with spaces and brackets.
MAX_TOKENS = 60
#: Characters of the longest valid e-mail address.
LONGEST = 254

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
_AT = r"[(\[{] ?at ?[)\]}]"
_SEED = re.compile(rf"[0-9@]|{_AT}", re.I)
_DOT = r"[(\[{] ?dot ?[)\]}]"
_SPELLED = re.compile(rf"[\w.+-]+(?: ?{_DOT} ?[\w+-]+)* ?{_AT} ?[\w-]+(?: ?(?:\.|{_DOT}) ?[\w-]+)+", re.I)

_ENDS_IN_DOT = re.compile(_DOT + " ?$", re.I)
_GOES_ON = re.compile(rf"(?: ?{_DOT} ?|[._+-])\w", re.I)


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes(kind: str, found: str) -> bool:
    """Whether the numbers in ``found`` are ones that its kind can have."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = _digits(found)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def exact_spans(text: str) -> list[tuple[int, int, str]]:
    """Pattern matches that pass their check, as (start, end, kind), sorted by start and kind."""
    spans, end, at = [], 0, text.find("@")
    seen = 0
    while at >= 0:
        # The run of name characters left of the sign; an earlier sign ends it.
        before = text[max(end, seen):at]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name and (host := _HOST.match(text, at)):
            end = host.end()
            spans.append((at - name, end, "email"))
        seen = at + 1
        at = text.find("@", max(seen, end))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(*m.span(), kind) for m in pattern.finditer(text) if _passes(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], EXACT.index(s[2])))


def _features(text: str, start: int, end: int) -> list[str]:
    """What a segment looks like as a whole."""
    s = text[start:end]
    digits = _digits(s)
    groups = [len(g) for g in re.findall(r"[0-9]+", s)]
    inner = "".join(sorted(set(re.sub(r"[\w]", "", s))))
    left, right = text[start - 1:start], text[end:end + 1]
    # An address goes on before or after these.
    before = left in (".", "_", "-", "+") or bool(_ENDS_IN_DOT.search(text[max(start - 8, 0):start]))
    after = bool(_GOES_ON.match(text, end))
    return ["bias", f"digits {min(len(digits), 20)}", f"groups {'-'.join(map(str, groups[:5]))}", f"signs {inner}",
            f"first {'0' if s[0].isdigit() else s[0] if not s[0].isalpha() else 'a'}",
            f"cut {left.isalnum() or left in ('+', '.', '@', '-', '#', '/')} {right.isalnum() or right in ('@', '/', '%')}",
            f"luhn {12 <= len(digits) <= 19 and luhn(digits)}", f"ip {bool(_IP.fullmatch(s))}",
            f"address {bool(_HOST.search(s))} {bool(_SPELLED.fullmatch(s))}", f"joined {before} {after}"]


def _arcs(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, str, list[str]]]]:
    """Token borders of a region, and its candidate segments (from border, to border, kind, features)."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    arcs = []
    for i, (a, first_end) in enumerate(tokens):
        c = text[a]
        if not (c in "+(" or c.isalnum()):
            continue
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            b = tokens[j][1]
            if not text[b - 1].isalnum():
                continue
            s = text[a:b]
            if any(x.isalpha() for x in s):
                kinds = ("email",) if "@" in s else ("spelled_email",) if _SEED.search(s) and "at" in s.lower() else ()
            else:
                kinds = [kind for kind, likely in (
                    ("ip", _IP.fullmatch(s)), ("card", True), ("phone", c == "+")) if likely and _passes(kind, s)]
                kinds += ["local_phone"] * (len(_digits(s)) >= 4)
            if kinds:
                found = _features(text, a, b)
                arcs += [(i, j + 1, kind, found) for kind in kinds]
    return [a for a, _ in tokens] + [end], arcs


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and at signs that could hold an entity, whole words at both ends."""
    regions: list[list[int]] = []
    for m in _SEED.finditer(text):
        if regions and m.start() - regions[-1][1] <= 12:
            regions[-1][1] = m.end()
            regions[-1][2] += m[0].isdigit()
            regions[-1][3] |= not m[0].isdigit()
        else:
            regions.append([m.start(), m.end(), int(m[0].isdigit()), not m[0].isdigit()])
    out: list[tuple[int, int]] = []
    for first, last, digits, sign in regions:
        if digits < 4 and not sign:
            continue
        reach = 48 if sign else 2
        a, b = max(first - reach, 0), min(last + reach, len(text))
        if sign:
            while a > max(first - LONGEST, 0) and not text[a - 1].isspace():
                a -= 1
            while b < min(last + LONGEST, len(text)) and not text[b].isspace():
                b += 1
        # Regions that meet are one, as an entity may lie across their border.
        while out and a <= out[-1][1]:
            a, b = min(a, out[-1][0]), max(b, out.pop()[1])
        out.append((a, b))
    return out


def _outside(spans: list[tuple[int, int, str]], regions: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of the regions that no span covers; both are sorted by start."""
    at = 0
    for start, end in regions:
        while at < len(spans) and spans[at][0] < end:
            a, b, _ = spans[at]
            if a > start:
                yield start, a
            start = max(start, b)
            if b > end:
                break
            at += 1
        if start < end:
            yield start, end


def _made_up_sentences(rng: random.Random, n: int) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Sentences with labelled entities, and look-alikes without; all numbers and names are invented."""
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice(["an", "er", "ti", "lo", "mas", "be", "ou", "st"]) for _ in range(rng.randint(1, 4)))

    def card(valid: bool) -> str:
        body = number(15)
        last = next(d for d in "0123456789" if luhn(body + d))
        digits = body + (last if valid else str((int(last) + rng.randint(1, 9)) % 10))
        return rng.choice([digits, " ".join(digits[i:i + 4] for i in range(0, 16, 4))])

    def local_phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"({a}) {b} {c}", f"{a}.{b}.{c}"])

    at, dot = lambda: rng.choice([" (at) ", "(at)", " [at] ", "[at]"]), lambda: rng.choice([".", " (dot) ", " [dot] ", "(dot)"])
    name = lambda: rng.choice([".", "_", "-", "+", " (dot) "]).join(word() for _ in range(rng.randint(1, 3))) + rng.choice(["", "", number(2)])
    host = lambda: "".join(word() + dot() for _ in range(rng.randint(1, 3)))
    entities = {
        "email": lambda: f"{word()}.{word()}@{word()}.{rng.choice(['com', 'org', 'net'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: card(True),
        "phone": lambda: f"+{rng.randint(1, 99)} {rng.choice([local_phone(), number(9)])}",
        "local_phone": local_phone,
        "spelled_email": lambda: f"{name()}{at()}{host()}{rng.choice(['com', 'org', 'net'])}"}
    others = [lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
              lambda: f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.{rng.randint(1900, 2030)}",
              lambda: f"{rng.randint(1, 999)},{number(3)}.{number(2)}", lambda: card(False),
              lambda: number(rng.randint(4, 15)), lambda: f"{number(1)}.{number(1)}.{number(2)}",
              lambda: f"{rng.randint(256, 999)}.{number(3)}.{number(2)}.{number(3)}", lambda: f"{number(4)}-{number(4)}",
              lambda: " ".join(number(rng.randint(1, 4)) for _ in range(rng.randint(2, 6))),
              lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32)), lambda: f"{word()} @ {number(4)}",
              lambda: f"{word()}{at()}{word()} {word()}"]
    made = []
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(3)), []
        for _ in range(rng.randint(1, 2)):
            text += rng.choice([" ", ": ", ", "])
            if rng.random() < 0.6:
                kind = rng.choice(KINDS)
                entity = entities[kind]()
                spans.append((len(text), len(text) + len(entity), kind))
            else:
                entity = rng.choice(others)()
            text += entity + rng.choice([" ", ". ", ", "]) + " ".join(word() for _ in range(2))
        made.append((text, spans))
    return made


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


@cache
def weights(sentences: int = 900, passes: int = 6, rate: float = 0.3, seed: int = 1) -> dict[tuple[str, str], float]:
    """Trained weight of each (kind, feature)."""
    w: dict[tuple[str, str], float] = defaultdict(float)
    rng = random.Random(seed)
    lattices = []
    for text, spans in _made_up_sentences(rng, sentences):
        borders, arcs = _arcs(text, 0, len(text))
        gold = {(a, b, kind) for a, b, kind in spans}
        lattices.append((len(borders) - 1, [(i, j, kind, [(kind, f) for f in found], (borders[i], borders[j], kind) in gold)
                                            for i, j, kind, found in arcs]))
    for turn in range(passes):
        rng.shuffle(lattices)
        step = rate / (1 + turn)
        for n, arcs in lattices:
            scores = [sum(w[f] for f in found) for _, _, _, found, _ in arcs]
            into, out = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
            for k, (i, j, *_) in enumerate(arcs):
                into[j].append(k)
                out[i].append(k)
            ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                ahead[j] = _log_sum([ahead[j - 1], *(ahead[arcs[k][0]] + scores[k] for k in into[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = _log_sum([behind[i + 1], *(behind[arcs[k][1]] + scores[k] for k in out[i])])
            for (i, j, _, found, gold), score in zip(arcs, scores):
                slope = gold - math.exp(ahead[i] + score + behind[j] - ahead[n])
                if abs(slope) > 1e-3:
                    for f in found:
                        w[f] += step * slope
    return dict(w)


def find_spans(text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The pinned spans of a text, and all of its spans, each sorted by start and kind."""
    if not text or not _SEED.search(text):
        return [], []
    exact = exact_spans(text)
    w, spans = weights(), set(exact)
    for start, end in _outside(exact, _regions(text)):
        borders, arcs = _arcs(text, start, end)
        n = len(borders) - 1
        into = defaultdict(list)
        for i, j, kind, found in arcs:
            into[j].append((sum(w.get((kind, f), 0.0) for f in found), i, kind))
        best, back = [0.0] * (n + 1), [("", 0)] * (n + 1)
        for j in range(1, n + 1):
            best[j], *back[j] = max([(best[j - 1], "", j - 1), *((best[i] + s, kind, i) for s, i, kind in into[j])])
        j = n
        while j:
            kind, i = back[j]
            if kind:
                spans.add((borders[i], borders[j], kind))
            j = i
    return exact, sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def personal_data(text: Column) -> Column:
    """Struct of counts by exact kind and ``base_sha256``, both of the pinned spans, and all ``spans`` as kind:start:end."""
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            exact, spans = find_spans(t)
            rows.append((*(sum(k == kind for _, _, k in exact) for kind in EXACT),
                         hashlib.sha256(_listed(exact).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return of(text)


def redact(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    out, done = [], 0
    for a, b, kind in find_spans(text)[1]:
        if a >= done:
            out.append(f"{text[done:a]}[{kind}]")
        done = max(done, b)
    return "".join(out) + text[done:]


def redacted_documents(docs: DataFrame, text: str = "text", n_chars: str | None = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and its length brought up to date in ``n_chars``."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    docs = docs.withColumn(text, clean(F.col(text)))
    if n_chars in docs.columns:
        docs = docs.withColumn(n_chars, F.length(F.col(text)).cast(docs.schema[n_chars].dataType))
    return docs
