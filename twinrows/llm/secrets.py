"""Secrets in texts: fixed patterns, and a small character network for what they miss.

The network reads every candidate together with the characters around it: the
password in an address such as ``scheme://user:password@host``, and each run of
eight or more key-like characters, unless it is a plain word of under 16
letters (all small, all capitals, or capitalised). It is a convolution over
character codes, written in numpy and trained on labelled findings. Its scores
are calibrated on findings kept aside, and its threshold is the highest that
still finds the wanted share of the short and of the long secrets among these.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm.tables import read

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LOGIN = re.compile(r"://[^\s/:@]{0,200}+:([^\s/@]{1,200}+)@")
_KEY = "[A-Za-z0-9+/_.=-]"
CANDIDATE = re.compile(rf"(?<!{_KEY})(?=[A-Za-z+/_.=-]*+[0-9]|[A-Z+/_.=-]*+[a-z][a-z+/_.=-]*+[A-Z]|[A-Z]{{2}}[A-Z+/_.=-]*+[a-z]|{_KEY}{{16}}){_KEY}{{8,}}")

BEFORE, WINDOW, STEP = 20, 64, 36
WIDTH, EMBEDDED, FILTERS = 5, 8, 24


class Finding(NamedTuple):
    """A labelled candidate: a text, where the candidate stands in it, and whether it is a secret."""

    text: str
    start: int
    end: int
    secret: bool


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of what the fixed patterns find, by start and then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of what the network shall score, without overlaps."""
    logins = [m.span(1) for m in LOGIN.finditer(text)] if "://" in text else []
    return logins + [m.span() for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, b in logins)]


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes around a candidate; one window of ``WINDOW`` characters for every ``STEP`` of its length."""
    out = []
    for at in range(start, end, STEP):
        piece = text[max(at - BEFORE, 0) : at - BEFORE + WINDOW]
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        codes = np.where(codes < 127, np.maximum(codes, 31) - 30, 97)
        left = max(BEFORE - at, 0)
        out.append(np.pad(codes, (left, WINDOW - left - len(codes))))
    return out


class SecretNetwork:
    """Embedding, convolution, maximum over places before and from the candidate's start, and a logistic output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "embed": draw(0, 0.5, (98, EMBEDDED)),
            "filters": draw(0, (2 / WIDTH / EMBEDDED) ** 0.5, (WIDTH * EMBEDDED, FILTERS)),
            "bias": np.zeros(FILTERS),
            "out": draw(0, 0.2, 2 * FILTERS),
            "offset": np.zeros(1),
        }
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        places = WINDOW - WIDTH + 1
        taken = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
        patches = w["embed"][taken].reshape(len(codes), places, -1)
        strength = patches @ w["filters"] + w["bias"]
        cut = BEFORE - WIDTH + 1
        best = np.concatenate([strength[:, :cut].argmax(1), cut + strength[:, cut:].argmax(1)], 1)
        pooled = np.maximum(np.take_along_axis(np.concatenate([strength, strength], 2), best[:, None], 1)[:, 0], 0)
        return taken, patches, best, pooled, pooled @ w["out"] + w["offset"]

    def fit(self, findings: Iterable[Finding], recall: float = 0.95, epochs: int = 12, batch: int = 64, seed: int = 7) -> SecretNetwork:
        """Train on four fifths of the findings; calibrate on the rest and set the threshold to reach ``recall`` there."""
        cases = [(code, f.secret, f.end - f.start < 16) for f in findings for code in windows(f.text, f.start, min(f.end, f.start + STEP))]
        codes, labels = np.array([c for c, _, _ in cases]), np.array([s for _, s, _ in cases], float)
        short = np.array([s for _, _, s in cases])
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(codes))
        held, order = order[: len(order) // 5], order[len(order) // 5 :]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(order)
            for low in range(0, len(order), batch):
                some = order[low : low + batch]
                step += 1
                for key, slope in self._gradients(codes[some], labels[some]).items():
                    first[key] += 0.1 * (slope - first[key])
                    second[key] += 0.01 * (slope**2 - second[key])
                    self.weights[key] -= 0.005 * first[key] / (1 - 0.9**step) / (np.sqrt(second[key] / (1 - 0.99**step)) + 1e-8)
        self._calibrate(self._forward(codes[held])[-1], labels[held], short[held], recall)
        return self

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        taken, patches, best, pooled, raw = self._forward(codes)
        error = (1 / (1 + np.exp(-raw)) - labels) / len(codes)
        back = error[:, None] * w["out"] * (pooled > 0)
        row = np.arange(len(codes))[:, None]
        chosen = patches[row, best]
        both = np.tile(np.arange(FILTERS), 2)
        filters = np.zeros_like(w["filters"].T)
        np.add.at(filters, both, np.einsum("nf,nfk->fk", back, chosen))
        embed = np.zeros_like(w["embed"])
        np.add.at(embed, taken[row, best], (back[:, :, None] * w["filters"].T[both]).reshape(*back.shape, WIDTH, EMBEDDED))
        return {"embed": embed, "filters": filters.T, "bias": back[:, :FILTERS].sum(0) + back[:, FILTERS:].sum(0), "out": error @ pooled, "offset": error.sum(keepdims=True)}

    def _calibrate(self, raw: np.ndarray, labels: np.ndarray, short: np.ndarray, recall: float) -> None:
        # A logistic curve from raw outputs to probabilities, by Newton's method with a small ridge; a step that overshoots is halved.
        inputs, curve = np.stack([raw, np.ones_like(raw)], 1), np.array([1.0, 0.0])

        def loss(curve: np.ndarray) -> float:
            return np.logaddexp(0, (1 - 2 * labels) * (inputs @ curve)).sum() + 0.005 * ((curve - [1, 0]) ** 2).sum()

        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
            bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
            step = np.linalg.solve(bend, inputs.T @ (p - labels) + 0.01 * (curve - [1, 0]))
            while loss(curve - step) > loss(curve) and np.abs(step).max() > 1e-9:
                step = step / 2
            curve = curve - step
        self.slope, self.shift = curve.tolist()
        # Short and long secrets must both be found, as the many easy ones would hide the others.
        groups = [np.sort(self._probability(raw[(labels == 1) & (short == size)])) for size in (True, False)]
        self.threshold = min((float(found[int((1 - recall) * len(found))]) for found in groups if len(found)), default=0.5)

    def _probability(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30)))

    def scores(self, codes: list[np.ndarray]) -> np.ndarray:
        """Calibrated probability that each window belongs to a secret."""
        parts = [self._probability(self._forward(np.array(codes[i : i + 1024]))[-1]) for i in range(0, len(codes), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0)


def example_findings(count: int = 12000, seed: int = 13) -> list[Finding]:
    """Invented labelled findings: random keys in the formats of common services, and harmless strings that look alike."""
    rng = random.Random(seed)
    letters, digits = string.ascii_lowercase, string.digits
    alphanumeric = string.ascii_letters + digits

    def pick(alphabet: str, low: int, high: int | None = None) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high or low)))

    starts = "b c d f g h j k l m n p qu r s t v w y z bl br ch cl cr dr fl fr gr pf ph pl pr sch sh sp st str th tr wh".split() + [""] * 12
    middles = "a e i o u a e i o u ai au ea ee ei ie io oo ou".split()
    ends = "n r s t l m d ng nd nt st ck ch th ll ly ss sh ff nth rts".split() + [""] * 14

    def word(low: int = 1, high: int = 4) -> str:
        return "".join(rng.choice(starts) + rng.choice(middles) + rng.choice(ends) for _ in range(rng.randint(low, high)))

    secret = (
        lambda: "ghp_" + pick(alphanumeric, 36),
        lambda: rng.choice(("sk_live_", "pk_live_", "rk_live_")) + pick(alphanumeric, 24),
        lambda: "xoxb-" + pick(digits, 11) + "-" + pick(alphanumeric, 24),
        lambda: "AIza" + pick(alphanumeric + "_-", 35),
        lambda: "eyJ" + pick(alphanumeric, 20, 40) + ".eyJ" + pick(alphanumeric, 30, 60) + "." + pick(alphanumeric + "_-", 43),
        lambda: pick(alphanumeric + "+/", 32, 64) + rng.choice(("", "=", "==")),
        lambda: "AKIA" + pick(string.ascii_uppercase + digits, 16),
        lambda: pick("0123456789abcdef", 32, 64),
        # Short keys are the hardest to tell from names, so there are more of them.
        *[lambda: pick(alphanumeric, 8, 15)] * 5,
        lambda: pick(alphanumeric, 16, 40),
        lambda: pick(string.ascii_letters, 16, 40),
    )
    password = (
        lambda: pick(alphanumeric + "!#$%&*+-_.", 6, 20),
        lambda: word().capitalize().translate(str.maketrans("aeos", "4305")) + pick(digits + "!#", 1, 4),
        lambda: word() + pick(digits, 0, 4),
    )
    harmless = (
        lambda: pick(digits, 16, 20),
        lambda: f"{word()}.{pick(digits, 1, 4)}.{word()}.example.com",
        lambda: f"mail{pick(digits, 1, 3)}.{word()}.example.org",
        lambda: "/".join((word(), word(), pick(digits, 1, 6), word())) + ".html",
        lambda: f"{pick(digits, 4)}-{pick(digits, 2)}-{pick(digits, 2)}T{pick(digits, 6)}.{pick(digits, 3)}",
        lambda: "-".join((word(), pick(digits, 1, 3), word(), word())),
        lambda: "_".join((word(), word(), "v" + pick(digits, 1, 2), word())),
        lambda: rng.choice("=-_.0") * rng.randint(16, 60) + pick(digits, 1),
        lambda: word().capitalize() + word() + word() + pick(digits, 1, 4) + "." + word().capitalize(),
        lambda: word().upper() + "-" + word().upper() + "-" + pick(digits, 3, 8),
        lambda: ".".join(pick(digits, 1, 3) for _ in range(4)) + rng.choice(("", "", ".")),
        lambda: "-".join((pick(digits, 3, 4), pick(digits, 2, 4), pick(digits, 2, 4))),
        lambda: pick(digits, 8, 16) + rng.choice(("", "", ".")),
        lambda: word(2, 6).upper() + rng.choice(("", ".", "-" + word().upper())),
        lambda: word() + word().capitalize() + rng.choice(("", word().capitalize())) + rng.choice(("", ".")),
        lambda: word().capitalize() + "." + word().capitalize(),
        lambda: word(4, 8) + rng.choice(("", ".", "-" + word())),
        lambda: word(4, 8).capitalize(),
        lambda: word() + rng.choice("-_.") + pick(digits, 1, 4) + rng.choice(("", ".", ".pdf", ".jpg", "@mail" + pick(digits, 1) + ".example.com")),
        lambda: word() + word() + pick(digits, 1, 4),
        lambda: rng.choice("=-_.") * rng.randint(16, 60),
    )
    out = []
    while len(out) < count:
        is_secret = rng.random() < 0.5
        login = is_secret and rng.random() < 0.2
        value = rng.choice(password if login else secret if is_secret else harmless)()
        before = " ".join(word() for _ in range(rng.randint(0, 5)))
        if login:
            hint = f"{rng.choice(('postgres', 'mysql', 'https', 'ftp', 'redis', 'amqp'))}://{word()}:"
            after = f"@{word()}{rng.choice(('', '.example.com', ':5432'))}/{word()}"
        else:
            hint = rng.choice(("key ", "Authorization: Bearer ", "credential=", "", "", "")) if is_secret else rng.choice(("see ", "id ", "http://", "", "", ""))
            hint += rng.choice(("", "", '"'))
            after = rng.choice(("", "", ",", "!!", ")", '"', "$$$", "%%%", "&&&", "###", "***")) + " " + " ".join(word() for _ in range(rng.randint(0, 6)))
        # Other harmless strings are never scored; secrets all count.
        if not is_secret and not candidates(value):
            continue
        if value.isupper() and not is_secret:
            before, after = before.upper(), after.upper()
        before += (" " if before else "") + hint
        out.append(Finding(before + value + after, len(before), len(before) + len(value), is_secret))
    return out


def text_spans(texts: list[str], network: SecretNetwork) -> list[list[tuple[int, int, int]]]:
    """``(start, kind index, end)`` of every secret in each text. Learned ones never overlap those of the patterns."""
    found, codes, owners = [pattern_spans(text) for text in texts], [], []
    for i, text in enumerate(texts):
        taken = found[i]
        for start, end in candidates(text):
            if not any(a < end and start < b for a, _, b in taken):
                pieces = windows(text, start, end)
                codes += pieces
                owners += [(i, start, end)] * len(pieces)
    scores = network.scores(codes)
    for i, start, end in sorted({owner for owner, score in zip(owners, scores) if score >= network.threshold}):
        found[i].append((start, 3, end))
    return [sorted(spans) for spans in found]


def scan(documents: DataFrame, network: SecretNetwork | None = None) -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end in characters) of every row of ``documents(doc_id, text)``.

    Without a ``network`` one is trained on ``example_findings``. A null or
    empty text has no findings. Repeated rows stay; other columns are ignored.
    """
    network = network or SecretNetwork().fit(example_findings())

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        spans = text_spans([text.as_py() or "" for text in texts], network)
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in spans], kind)

    return documents.select(F.col("doc_id").cast("long"), find(F.col("text").cast("string")).alias("findings"))


def hider(network: SecretNetwork | None = None, mark: str = "[secret]") -> Callable[[Column], Column]:
    """A function from a text column to the same texts with ``mark`` in place of every secret. Null stays null."""
    network = network or SecretNetwork().fit(example_findings())

    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        out = []
        for text, spans in zip(texts, text_spans([text or "" for text in texts], network)):
            parts, done = [], 0
            for start, _, end in spans:
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if spans else text)
        return pa.array(out, pa.string())

    return lambda text: hide(text.cast("string"))


def report(findings: DataFrame) -> DataFrame:
    """Counts of each fixed pattern, a digest of their places, and all places as ``kind:start:end`` in order."""

    def places(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")

    base = F.filter("findings", lambda f: f.kind != "learned")
    return findings.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table."""
    return report(scan(read(spark, data_dir, "documents")))
