"""Finding credentials in text: fixed patterns, and a conditional random field beside them.

Three patterns give the base findings. A linear-chain conditional random field
then tags the pieces of every string that could hold a credential (eight or
more characters, one of them a digit; or five or more of any kind after a key
word or an assignment sign) as the beginning, inside or outside of a
secret. It looks at the shape of a piece, at the words and signs around it and
at what the whole text looks like; Viterbi picks the best tag sequence. All
other words can only be outside, so the chain falls apart at them and each such
string is decoded on its own with the same result.

Real credentials must not be kept as training data, so the field is trained on
lines that ``training_lines`` invents from a fixed seed: keys and values of the
usual forms, and strings that only look alike (addresses, phone and card
numbers, versions, commit ids, settings, words that only follow a key word).

Defined results: a null text counts as empty and has no finding. Findings are in
code points, end exclusive. A string that the field tags and a pattern also
covers is reported once, by the pattern. Rows are judged one by one.
"""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "crf")

FINDING = "kind string, start int, end int, secret_start int"

JOINED = frozenset(string.ascii_letters + string.digits + "+/_.=~@-")
RUN = re.compile(r"[A-Za-z0-9+/_.=~@-]+")
FROM_DIGIT = re.compile(r"[0-9][A-Za-z0-9+/_.=~@-]*")
PIECE = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
WORD = re.compile(r"[A-Za-z]+|[:=(+/#]")
MIN_STRING = 8
CONTEXT = 40

KEY_WORDS = frozenset("password passwd pwd pass secret token apikey api key auth bearer authorization credential credentials private access".split())
ID_WORDS = frozenset("commit sha md5 checksum version phone tel call card isbn order id ref page www http https mail".split())
PASS_WORDS = frozenset("password passwd pwd pass secret token apikey bearer credential".split())
#: Words that stand where a password would, but say something about it.
SAYINGS = frozenset("string required optional false hidden empty unknown reset changed expired invalid missing default value field input please enter forgot text number none null true bearer basic".split())
FOLLOWING = re.compile(
    rf"""(?:[:=]|(?<![a-z])(?:{"|".join(sorted(KEY_WORDS, key=len, reverse=True))})(?![a-z]))["']?\s{{0,3}}[:=]?\s{{0,3}}["']?(?=[a-z0-9][a-z0-9+/_.=~@-]{{4}})""",
    re.ASCII | re.IGNORECASE,
)
OUTSIDE, BEGIN, INSIDE = range(3)


def patterns(text: str) -> list[tuple[str, int, int, int]]:
    """Base findings: kind, start, end, and where the secret itself starts."""
    found = []
    if "=" in text or ":" in text:
        for m in ASSIGNED.finditer(text):
            if m.end(2) - m.start(2) >= MIN_ASSIGNED:
                found.append(("assign", m.start(), m.end(), m.start(2)))
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]


def _shape(piece: str) -> str:
    kinds = ("d" if any(c.isdigit() for c in piece) else "") + ("a" if any(c.islower() for c in piece) else "") + ("A" if any(c.isupper() for c in piece) else "")
    if kinds == "da" and not set(piece) - set("0123456789abcdef"):
        return "hex"
    return kinds or piece


def _word_class(word: str) -> str:
    low = word.lower()
    return "key" if low in KEY_WORDS else "id" if low in ID_WORDS else "word" if low.isalpha() else low


def features(pieces: list[str], before: str, after: str, assigns: bool) -> list[list[str]]:
    """Feature names for each piece of one string, given the text around it."""
    words = WORD.findall(before)[-3:]
    context = [_word_class(w) for w in words]
    file = "config" if assigns else "prose"
    rows = []
    for i, piece in enumerate(pieces):
        shape, size = _shape(piece), min(len(piece) // 4, 9)
        left = [*context, *(_word_class(p) for p in pieces[max(0, i - 3) : i])][-3:]
        near = "key" in left
        row = ["bias", f"shape={shape}", f"size={size}", f"{shape}/{size}", f"{shape}/{size}/{near}", f"file={file}/{near}", f"last={left[-1] if left else ''}"]
        row += [f"left={w}" for w in set(left)]
        named = any(w.lower() in PASS_WORDS for w in [*words, *pieces[max(0, i - 3) : i]][-3:])
        kind = "saying" if piece.lower() in SAYINGS else "alpha" if piece.isalpha() else "sign" if len(piece) == 1 and not piece.isalnum() else "digits"
        row += [f"{kind}/{named}/{left[-1] if left else ''}", f"{shape}/{kind}/{named}/{left[-1] if left else ''}"]
        row.append(f"next={_shape(pieces[i + 1])[:2] if i + 1 < len(pieces) else after[:1].strip() and 'sign'}")
        rows.append(row)
    return rows


class SecretTagger:
    """Weights of the chain: one row of three per feature, and one per pair of tags."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e9

    def _scores(self, rows: list[list[str]]) -> np.ndarray:
        out = np.zeros((len(rows), 3))
        for i, row in enumerate(rows):
            for f in row:
                if (w := self.weights.get(f)) is not None:
                    out[i] += w
        out[0, INSIDE] = -1e9
        return out

    def decode(self, rows: list[list[str]]) -> list[int]:
        """The best tag sequence, by Viterbi."""
        scores = self._scores(rows)
        best, back = scores[0], []
        for s in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + s
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def learn(self, rows: list[list[str]], tags: list[int], rate: float) -> None:
        """One step up the gradient of the sequence's log-likelihood."""
        scores, n = self._scores(rows), len(rows)
        ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0) + scores[i]
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.moves + scores[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        expected = np.exp(ahead + behind - total)
        for i, row in enumerate(rows):
            step = -rate * expected[i]
            step[tags[i]] += rate
            for f in row:
                self.weights[f] = self.weights.get(f, 0) + step
            if i:
                self.moves -= rate * np.exp(ahead[i - 1][:, None] + self.moves + scores[i] + behind[i] - total)
                self.moves[tags[i - 1], tags[i]] += rate
        self.moves[OUTSIDE, INSIDE] = -1e9


def strings(text: str) -> list[tuple[int, int]]:
    """Places of all strings that could hold a credential; one pass, whatever the text."""
    found, done = [], 0
    for m in FROM_DIGIT.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in JOINED:
            start -= 1
        done = m.end()
        if done - start >= MIN_STRING:
            found.append((start, done))
    known, done = set(found), 0
    for m in FOLLOWING.finditer(text):
        if (start := m.end()) < done:
            continue
        end = RUN.match(text, start).end()
        while start > done and text[start - 1] in JOINED:
            start -= 1
        done = end
        if (start, end) not in known:
            found.append((start, end))
    return sorted(found)


def _around(text: str, start: int, end: int) -> tuple[str, str]:
    return text[max(0, start - CONTEXT) : start].rpartition("\n")[2], text[end : end + 1]


def looks_assigned(text: str) -> bool:
    """File feature: at least one assignment sign in every 200 characters."""
    return 200 * text.count("=") >= len(text)


def tagged(text: str, tagger: SecretTagger) -> list[tuple[int, int]]:
    """Places that the field calls secrets."""
    found, file = [], None
    for start, end in strings(text):
        file = looks_assigned(text) if file is None else file
        pieces = PIECE.findall(text[start:end])
        tags, at, begun = tagger.decode(features(pieces, *_around(text, start, end), file)), start, None
        for piece, tag in zip(pieces, tags, strict=True):
            if tag != INSIDE and begun is not None:
                found.append((begun, at))
                begun = None
            begun = at if tag == BEGIN else begun
            at += len(piece)
        if begun is not None:
            found.append((begun, end))
    return found


def training_lines(n: int, seed: int) -> list[tuple[str, int, int]]:
    """Invented lines with the place of the secret in each (equal ends: none)."""
    rng = random.Random(seed)
    some = lambda alphabet, k: "".join(rng.choices(alphabet, k=k))
    low, up, dig = string.ascii_lowercase, string.ascii_uppercase, string.digits
    word = lambda: some(low, rng.randint(2, 9))
    secret = (
        lambda: some("0123456789abcdef", rng.choice([16, 18, 24, 32, 40, 64])),
        lambda: some(low + up + dig, rng.randint(16, 48)) + "7",
        lambda: some(low + up + dig, 12) + rng.choice("+/-_") + some(low + up + dig, rng.randint(10, 30)) + "4",
        lambda: "AKIA" + some(up + dig, 15) + "3",
        lambda: rng.choice(["ghp", "sk", "xoxb", "glpat"]) + rng.choice("_-") + some(low + up + dig, rng.randint(20, 36)) + "5",
    )
    other = (
        lambda: f"{word()}.{some(dig, 2)}@{word()}{some(dig, 1)}.example.com",
        lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        lambda: f"+{some(dig, 1)} ({some(dig, 3)}) {some(dig, 3)}-{some(dig, 4)}",
        lambda: some(dig, 16),
        lambda: f"{rng.randint(1990, 2030)}-{some(dig, 2)}-{some(dig, 2)}",
        lambda: f"https://www.{word()}.org/{word()}/{some(dig, 5)}",
        lambda: f"{word()}{some(dig, 2)}.{word()}",
        lambda: f"{rng.choice(['commit', 'sha', 'md5', 'checksum'])} {some('0123456789abcdef', rng.choice([32, 40]))}",
        lambda: f"{word()}-{word()}-{some(dig, 3)}",
    )
    mixed = lambda a, b: some(low, 1) + some(up, 1) + some(low + up, rng.randint(a, b))
    short = (
        lambda: some(low, rng.randint(5, 12)),
        lambda: "".join(some(low, rng.randint(3, 8)).capitalize() for _ in range(rng.randint(1, 4))) + some(low, 3),
        lambda: some(up, 1) + some(low, 1) + some(dig, 1) + some(low + dig, rng.randint(2, 6)),
        lambda: mixed(4, 30),
    )
    setting = (
        lambda: f"{rng.choice(keys)}{rng.choice([': ', '=', ' = ', ' '])}{rng.choice(sorted(SAYINGS))}",
        lambda: f"{rng.choice(keys)} {some(low, rng.randint(3, 10))}",
        lambda: f"{word()}{rng.choice([': ', '=', ' = '])}{rng.choice([str, str.capitalize])(some(low, rng.randint(4, 12)))}",
        lambda: f"{word()}{rng.choice([': ', '=', ' = '])}{mixed(4, 12)}",
    )
    keys = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "auth", "bearer", "access_key", "credential", "private_key"]
    lines = []
    for i in range(n):
        before, after = " ".join(word() for _ in range(rng.randint(0, 5))), " ".join(word() for _ in range(rng.randint(0, 4)))
        if i % 3 == 0 and rng.random() < 0.5:
            bearer = rng.random() < 0.2
            head = f"{before} " + (rng.choice(["Bearer ", "Authorization: Bearer "]) if bearer else rng.choice(["password", "passwd", "pwd", "pass", "secret", "token"]) + rng.choice(["=", " = ", ": ", ' = "', '": "']))
            value = mixed(10, 38) if bearer else rng.choice(short)()
            lines.append((f"{head}{value} {after}", len(head), len(head) + len(value)))
        elif i % 3 == 0:
            lines.append((f"{before} {rng.choice(setting)()} {after}", 0, 0))
        elif rng.random() < 0.5:
            key = "" if rng.random() < 0.2 else rng.choice(keys) + rng.choice(["=", " = ", ": ", ' = "', " ", '": "'])
            head, value = f"{before} {key}", rng.choice(secret)()
            lines.append((f"{head}{value} {after}", len(head), len(head) + len(value)))
        else:
            lines.append((f"{before} {rng.choice(other)()} {after}", 0, 0))
    return lines


def train(n_lines: int = 3000, rounds: int = 4, seed: int = 11) -> SecretTagger:
    """Fit the field to invented lines; equal arguments give equal weights."""
    tagger = SecretTagger()
    for r in range(rounds):
        for text, a, b in training_lines(n_lines, seed):
            for start, end in strings(text):
                pieces = PIECE.findall(text[start:end])
                at = start + np.cumsum([0, *map(len, pieces[:-1])])
                tags = [(BEGIN if x == a else INSIDE) if a <= x < b else OUTSIDE for x in at]
                if INSIDE in tags and BEGIN not in tags:
                    tags[tags.index(INSIDE)] = BEGIN
                tagger.learn(features(pieces, *_around(text, start, end), looks_assigned(text)), tags, 0.1 / math.sqrt(r + 1))
    return tagger


@lru_cache(maxsize=1)
def _trained() -> SecretTagger:
    return train()


def findings(text: str | None, tagger: SecretTagger) -> list[tuple[str, int, int, int]]:
    """All findings in a text by start, then kind."""
    if not text:
        return []
    base = patterns(text)
    taken = sorted((a, b) for _, a, b, _ in base)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max, initial=0))
    more = [("crf", a, b, a) for a, b in tagged(text, tagger) if reach[bisect_left(starts, b)] <= a]
    return sorted(base + more, key=lambda f: (f[1], KINDS.index(f[0])))


def find(text: Column, tagger: SecretTagger | None = None) -> Column:
    """Array of findings (``kind``, ``start``, ``end``, ``secret_start``) for each text."""
    model = tagger or _trained()

    @F.pandas_udf(f"array<struct<{FINDING.replace(' string', ':string').replace(' int', ':int')}>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "secret_start"), f, strict=True)) for f in findings(t, model)] for t in texts], dtype=object)

    return scan(text)


def redact(text: Column, mask: str = "<secret>", tagger: SecretTagger | None = None) -> Column:
    """The text with every secret replaced by ``mask``; the key before an assigned secret stays."""
    model = tagger or _trained()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            kept, at = [], 0
            for _, _, end, start in findings(text, model):
                if end > at:
                    kept += [text[at : max(start, at)], mask if start >= at else ""]
                    at = end
            out.append("".join([*kept, text[at:]]) if kept else text)
        return pd.Series(out, dtype=object)

    return clean(text)
