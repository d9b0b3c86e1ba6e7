"""Secrets in texts: plain rules, and a character network for what the rules miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut, mix, read_table, text_bytes

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")

CANDIDATE = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"))
HEX_BYTE = np.isin(np.arange(256), list(b"0123456789abcdef"))
BEFORE, INSIDE, AFTER = 24, 48, 8
LEAST = 8
TOGETHER = 4096
MOST = 3000


def _runs(data: np.ndarray, members: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Longest runs of the bytes in ``members``, of ``least`` bytes or more."""
    edge = np.zeros(len(data) + 2, dtype=np.int8)
    edge[1:-1] = members[data]
    turns = np.flatnonzero(np.diff(edge)).reshape(-1, 2)
    return [tuple(run) for run in turns[turns[:, 1] - turns[:, 0] >= least].tolist()]


def rule_spans(data: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans that the rules find in a UTF-8 text, in code points, by start and kind."""
    raw, spans = data.tobytes(), []
    lowered = raw.lower()
    if any(name in lowered for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(raw.decode()) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        spans += [("access", *m.span()) for m in ACCESS.finditer(raw.decode()) if len(m[0]) >= 16]
    spans += [("hex", *_code_points(raw, run)) for run in _runs(data, HEX_BYTE, 32)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _code_points(raw: bytes, run: tuple[int, int]) -> tuple[int, int]:
    start = len(raw[:run[0]].decode())
    return start, start + run[1] - run[0]


@dataclass
class Candidates:
    """Runs of ``LEAST`` or more characters that keys and tokens are written in, and the windows that cover them.

    A window shows up to ``INSIDE`` characters of a run. A longer run has several that overlap
    by half, the last one at its end. ``owner`` is the run of each window, ``known`` says that a
    rule found a secret in the window, and ``open`` that no rule found anything in the run.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    known: np.ndarray
    open: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, spans: list[tuple[str, int, int]]) -> Candidates:
        runs = np.array(_runs(data, CANDIDATE, LEAST), dtype=np.int64).reshape(-1, 2)
        # Code points before each byte, for places in the text.
        points = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=points[1:])
        step = INSIDE // 2
        count = 1 + np.maximum(runs[:, 1] - runs[:, 0] - INSIDE + step - 1, 0) // step
        owner = np.repeat(np.arange(len(runs)), count)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        first = np.maximum(np.minimum(runs[owner, 0] + turn * step, runs[owner, 1] - INSIDE), runs[owner, 0])
        last = np.minimum(first + INSIDE, runs[owner, 1])
        known, open_ = np.zeros(len(owner), dtype=bool), np.ones(len(runs), dtype=bool)
        starts, ends = points[runs[:, 0]], points[runs[:, 1]]
        for kind, a, b in spans:
            open_ &= (ends <= a) | (starts >= b)
            if kind == "assign":  # the name is no secret
                text = data[np.searchsorted(points, a, "right") - 1:np.searchsorted(points, b, "right") - 1].tobytes().decode()
                a += ASSIGN.match(text).start(2)
            known |= np.minimum(points[last], b) - np.maximum(points[first], a) >= LEAST
        return cls(data, starts, ends, owner, first, last, known, open_)

    def windows(self, picked: np.ndarray) -> np.ndarray:
        """A row of bytes per window, at fixed places: what comes before, its part of the run and what follows."""
        padded = np.concatenate([np.zeros(BEFORE, np.uint8), self.data, np.zeros(INSIDE + AFTER, np.uint8)])
        first, last = self.first[picked, None], self.last[picked, None]
        shown = padded[first + np.arange(BEFORE + INSIDE)]
        shown[:, BEFORE:][first + np.arange(INSIDE) >= last] = 0
        return np.concatenate([shown, padded[last + BEFORE + np.arange(AFTER)]], axis=1)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rule spans and the windows of all candidates of every whole text.

    Returns the key, ``spans`` (kind, start, end) and ``candidates`` (start and end of the
    candidate, window and whether a rule found a secret in it), a row for each window.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text))
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"_key {kind}, spans array<struct<kind:string,start:long,end:long>>, "
                           "candidates array<struct<start:long,end:long,window:binary,known:boolean>>"
                           ).withColumnRenamed("_key", key)


SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("window", pa.binary()), ("known", pa.bool_())]))


def _labelled(found: Candidates) -> np.ndarray:
    """Windows that can teach: those with a secret, and those of runs in which no rule found anything."""
    return np.flatnonzero(found.known | found.open[found.owner])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, candidates = [], []
        for data in text_bytes(batch.column(1)):
            rules = rule_spans(data)
            spans.append([dict(zip(("kind", "start", "end"), span)) for span in rules])
            found = Candidates.of(data, rules)
            picked = _labelled(found)
            own = found.owner[picked]
            candidates.append([dict(zip(("start", "end", "window", "known"), row)) for row in zip(
                found.starts[own].tolist(), found.ends[own].tolist(), map(bytes, found.windows(picked)), found.known[picked].tolist())])
        yield pa.record_batch([batch.column(0), pa.array(spans, SPAN), pa.array(candidates, FOUND)],
                              names=["_key", "spans", "candidates"])


def _lowest(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` different windows of each label that hash lowest in these texts."""
    kept = {label: (np.zeros(0, np.uint64), np.zeros((0, BEFORE + INSIDE + AFTER), np.uint8)) for label in (True, False)}
    waiting = {True: [], False: []}

    def settle(label):
        order, windows = (np.concatenate(part) for part in zip(kept[label], *waiting[label]))
        order, at = np.unique(order, return_index=True)
        kept[label], waiting[label] = (order[:most], windows[at[:most]]), []

    for batch in batches:
        for data in text_bytes(batch.column(0)):
            found = Candidates.of(data, rule_spans(data))
            picked = _labelled(found)
            for at in range(0, len(picked), TOGETHER):
                part = picked[at:at + TOGETHER]
                windows, known = found.windows(part), found.known[part]
                order = np.zeros(len(part), np.uint64)
                for column in np.ascontiguousarray(windows).view(np.uint64).T:
                    order = mix(order + column + np.uint64(1))
                for label in (True, False):
                    low = known == label
                    if len(kept[label][0]) == most:
                        low &= order < kept[label][0][-1]
                    if low.any():
                        waiting[label].append((order[low], windows[low]))
                        if sum(len(part[0]) for part in waiting[label]) > most:
                            settle(label)
    for label in (True, False):
        settle(label)
        order, windows = kept[label]
        yield pa.record_batch([pa.array([bytes(w) for w in windows], pa.binary()), pa.array([label] * len(order), pa.bool_()),
                               pa.array(order.view(np.int64) ^ np.int64(-1 << 63))], names=["window", "known", "place"])


@dataclass
class CharacterNet:
    """One convolution over characters, its strongest responses, and a logistic layer."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    level: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    WIDTH = 5

    @classmethod
    def new(cls, rng: np.random.Generator, size: int = 10, filters: int = 24) -> CharacterNet:
        return cls(rng.normal(0, 0.3, (256, size)), rng.normal(0, 0.15, (cls.WIDTH * (size + 1), filters)),
                   np.zeros(filters), rng.normal(0, 0.1, 2 * filters), np.zeros(1))

    def _forward(self, codes: np.ndarray):
        # One more input marks the candidate's own characters.
        inside = np.zeros((*codes.shape, 1))
        inside[:, BEFORE:BEFORE + INSIDE, 0] = codes[:, BEFORE:BEFORE + INSIDE] > 0
        seen = np.concatenate([self.letters[codes], inside], axis=2)
        slices = np.concatenate([seen[:, k:codes.shape[1] - self.WIDTH + 1 + k] for k in range(self.WIDTH)], axis=2)
        response = np.maximum(slices @ self.filters + self.bias, 0)
        top = response.argmax(axis=1)
        pooled = np.concatenate([np.take_along_axis(response, top[:, None], 1)[:, 0], response.mean(axis=1)], axis=1)
        return slices, response, top, pooled, pooled @ self.out + self.level[0]

    def logits(self, codes: np.ndarray) -> np.ndarray:
        """As ``_forward``, from what each character adds at each place of a filter, worked out once."""
        parts = self.filters.reshape(self.WIDTH, -1, self.filters.shape[1])
        plain = np.einsum("vs,ksf->kvf", self.letters, parts[:, :-1])
        table = np.concatenate([plain, plain + parts[:, -1:]], axis=1).astype(np.float32)
        table[0] += self.bias
        found, length = np.zeros(len(codes)), codes.shape[1] - self.WIDTH + 1
        for a in range(0, len(codes), 128):
            seen = codes[a:a + 128].astype(np.intp)
            seen[:, BEFORE:BEFORE + INSIDE] += 256 * (seen[:, BEFORE:BEFORE + INSIDE] > 0)
            response = table[0].take(seen[:, :length], axis=0)
            for k in range(1, self.WIDTH):
                response += table[k].take(seen[:, k:k + length], axis=0)
            np.maximum(response, 0, out=response)
            found[a:a + 128] = np.concatenate([response.max(axis=1), response.mean(axis=1)], axis=1) @ self.out + self.level[0]
        return found

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        return 1 / (1 + np.exp(-(self.slope * self.logits(codes) + self.shift)))

    def _gradients(self, codes: np.ndarray, labels: np.ndarray, share: np.ndarray):
        slices, response, top, pooled, logits = self._forward(codes)
        error = (1 / (1 + np.exp(-logits)) - labels) * share / len(codes)
        back = error[:, None] * self.out
        half = response.shape[2]
        flow = np.repeat(back[:, None, half:] / response.shape[1], response.shape[1], axis=1)
        np.put_along_axis(flow, top[:, None], np.take_along_axis(flow, top[:, None], 1) + back[:, None, :half], 1)
        flow *= response > 0
        inputs = flow @ self.filters.T
        letters, size = np.zeros_like(self.letters), self.letters.shape[1]
        for k in range(self.WIDTH):
            part = inputs[:, :, k * (size + 1):k * (size + 1) + size]
            np.add.at(letters, codes[:, k:k + part.shape[1]], part)
        return (letters, np.einsum("nlc,nlf->cf", slices, flow, optimize=True), flow.sum(axis=(0, 1)),
                pooled.T @ error, np.array([error.sum()]))

    def fit(self, codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 6, rate: float = 0.01) -> None:
        """Adam on the logistic loss, with both classes weighing the same."""
        weights = (self.letters, self.filters, self.bias, self.out, self.level)
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
                step += 1
                for w, g, m, s in zip(weights, self._gradients(codes[rows], labels[rows], share[rows]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit probabilities to held-out findings, then set the threshold.

        Of those that find ``recall`` of the secrets, it has the fewest false findings. If several
        do as well, it lies midway between the last ordinary candidate and the first secret above it.
        """
        logits = self.logits(codes)
        goal = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
        for _ in range(500):
            error = 1 / (1 + np.exp(-(self.slope * logits + self.shift))) - goal
            self.slope -= 0.1 * float((error * logits).mean()) / (1 + float((logits ** 2).mean()) / 4)
            self.shift -= 0.5 * float(error.mean())
        chances = self.chances(codes)
        found, others = np.sort(chances[labels == 1]), chances[labels == 0]
        highest = found[int((1 - recall) * len(found))]
        ordinary = others[others < highest].max(initial=0.0)
        self.threshold = float((ordinary + found[found > ordinary][0]) / 2)


def codes_of(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(len(windows), -1)


def train(findings: DataFrame, most: int = MOST, recall: float = 0.95, seed: int = 0, complete: bool = True) -> CharacterNet | None:
    """Train on labelled findings: ``window`` and ``known``, as ``scan`` returns them.

    At most ``most`` findings of each label are used, those whose window hashes lowest. Every
    candidate is shown three times: as it stands, by its value alone, and with the value at the end of an
    ordinary candidate, so that the network learns the look of a value and not its name or place.
    A fifth is held out to calibrate. With under ten findings of either label there is no network.

    Unless the labels are ``complete``, a candidate that isn't known may still be a secret. The
    network is then trained again without those that the first one takes for secrets.
    """
    rows, place = [], F.col("place") if "place" in findings.columns else F.xxhash64("window")
    for known in (True, False):
        rows += [(bytes(row[0]), known) for row in findings.where(F.col("known") == known).select("window", place.alias("place"))
                 .distinct().orderBy("place", "window").limit(most).collect()]
    net = _fit(rows, recall, seed)
    if net is None or complete:
        return net
    likely = net.chances(codes_of([bare(window) for window, _ in rows])) >= net.threshold
    return _fit([row for row, secret in zip(rows, likely) if row[1] or not secret], recall, seed) or net


def _fit(rows: list[tuple[bytes, bool]], recall: float, seed: int) -> CharacterNet | None:
    labels = np.array([known for _, known in rows], dtype=np.float64)
    if min(labels.sum(), (1 - labels).sum()) < 10:
        return None
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    if not 0 < labels[held].sum() < len(held):
        return None

    def samples(picked):
        windows = [rows[k][0] for k in picked]
        plain = [rows[k][0] for k in picked if not rows[k][1]]
        leads = [plain[k] for k in rng.integers(0, len(plain), len(windows))]
        return (codes_of(windows + [bare(window) for window in windows] + [joined(*pair) for pair in zip(leads, windows)]),
                np.tile(labels[picked], 3))

    net = CharacterNet.new(rng)
    net.fit(*samples(used), rng)
    net.calibrate(*samples(held), recall)
    return net


def _value(window: bytes) -> bytes:
    """What a candidate shows in a window, without the name it is assigned to."""
    return window[BEFORE:BEFORE + INSIDE].rstrip(b"\0").rpartition(b"=")[2]


def bare(window: bytes) -> bytes:
    """The same candidate without its surroundings and the name it is assigned to."""
    return bytes(BEFORE) + _value(window).ljust(INSIDE, b"\0") + bytes(AFTER)


def joined(lead: bytes, window: bytes) -> bytes:
    """The end of a candidate that begins like ``lead`` and ends with the value of ``window``, as in a path."""
    run = _value(lead) + b"/" + _value(window)
    return run[:-INSIDE][-BEFORE:].rjust(BEFORE, b"\0") + run[-INSIDE:].ljust(INSIDE, b"\0") + bytes(AFTER)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of secrets in every whole text: all that the rules find, and what the network adds.

    The network scores every candidate that no rule found, with its surroundings; a long one
    counts by its highest score. It is trained on ``findings``, labelled windows as ``train``
    takes them; without any, on the rules' findings in these texts, where a candidate without one
    is taken for ordinary only if it doesn't look like those. NULL and
    empty text have no spans. Returns the key and ``spans``: kind, start and end in code points, sorted.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    complete = findings is not None
    if not complete:
        findings = rows.select("_text").mapInArrow(lambda batches: _lowest(batches, MOST),
                                                   "window binary, known boolean, place long")
        findings = cut(findings)
    net = train(findings, complete=complete)
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _judge(batches, net), f"_key {kind}, spans array<struct<kind:string,start:long,end:long>>"
                           ).withColumnRenamed("_key", key)


def _judge(batches: Iterator[pa.RecordBatch], net: CharacterNet | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, waiting, size = [], [], 0

        def settle():
            chances = net.chances(np.concatenate([windows for *_, windows in waiting]))
            at = 0
            for own, found, part, windows in waiting:
                runs = found.owner[part[chances[at:at + len(part)] >= net.threshold]]
                own.update(("learned", int(found.starts[k]), int(found.ends[k])) for k in runs)
                at += len(part)
            waiting.clear()

        for data in text_bytes(batch.column(1)):
            rules = rule_spans(data)
            learned = set()
            spans.append((rules, learned))
            if net is None:
                continue
            found = Candidates.of(data, rules)
            picked = np.flatnonzero(found.open[found.owner])
            for at in range(0, len(picked), TOGETHER):
                part = picked[at:at + TOGETHER]
                waiting.append((learned, found, part, found.windows(part)))
                size += len(part)
                if size >= TOGETHER:
                    settle()
                    size = 0
        if waiting:
            settle()
        listed = [[dict(zip(("kind", "start", "end"), span)) for span in sorted(
            [*rules, *learned], key=lambda s: (s[1], KINDS.index(s[0])))] for rules, learned in spans]
        yield pa.record_batch([batch.column(0), pa.array(listed, SPAN)], names=["_key", "spans"])


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of every document by kind, with a digest of the rules' spans and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
