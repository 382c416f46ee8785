"""Personal data found by labelers that vote, weighed by how reliable they prove.

Strict patterns give mail addresses, network addresses, card numbers and
international phone numbers; these always count. Looser candidates, such as
phone numbers without a country code, count only if the evidence for them is
good. Labelers of three kinds vote on every span: value patterns, word lists
(gazetteers) and the words before the span. Expectation-maximisation over the
counts of vote combinations estimates how often each labeler votes so on
personal and on other spans, and a logistic model trained on the result
decides about the candidates. All scanning is done with column expressions;
only the table of vote combinations, which is bounded, comes to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwise.llm.spans import in_order, listed, of_kind, with_spans
from peakwise.llm.tables import written

_LOCAL = "A-Za-z0-9._%+-"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Possessive and anchored at the start of a run, so long runs cost linear time.
BASE = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "local_phone": r"(?<![0-9+(./-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "national_id": r"(?<![0-9./-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "spelled_email": rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?[\[(](?:dot|DOT)[\])] ?[A-Za-z0-9-]++)++",
}
KINDS = {**BASE, **CANDIDATES}
#: Characters before a span that the context labelers read.
CONTEXT = 48
CONTACT_WORDS = r"(?i)\b(call|phone|tel|telephone|mobile|fax|contact|mail|e-mail|email|reach|ssn|social security|card|visa|account|write to)\b"
CODE_WORDS = r"(?i)\b(version|order|invoice|isbn|issn|page|part|serial|article|item|ticket|build|case|ref|figure|model)\b"
#: Gazetteers: top-level domains of personal mail, first digits of card issuers, placeholder values.
MAIL_ENDS = r"(?i)(com|net|org|edu|de|fr|es|uk)$"
CARD_STARTS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
PLACEHOLDERS = r"^\D*(000|123-45-6789|111|999|078-05-1120)|555.?01[0-9]{2}$|^(0|10|127|192\.168|255)\."
LABELERS = ["shape", "known_values", "contact_words", "code_words"]
THRESHOLD = 0.8


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a strict pattern holds up."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")),
        "phone": digits.between(9, 15),
    }.get(kind, F.lit(True))


def valid_spans(kind: str) -> Column:
    return F.filter(f"found_{kind}", lambda s: valid(kind, s["value"]))


def votes(span: Column) -> list[Column]:
    """1 for personal, -1 for not, 0 for no opinion, in the order of ``LABELERS``."""
    kind, value, before = span["kind"], span["value"], span["before"]
    strict = kind.isin(*BASE) | value.rlike(r"^\(?[2-9][0-9]{2}\)?[ .-][2-9][0-9]{2}[ .-]") | (
        (kind == "national_id") & ~value.rlike("^(000|666|9)|-00-|-0000$")) | (kind == "spelled_email")
    known = ((kind.isin("email", "spelled_email") & value.rlike(MAIL_ENDS)) | ((kind == "card") & value.rlike(CARD_STARTS)))
    return [F.when(strict, 1).otherwise(-1), F.when(value.rlike(PLACEHOLDERS), -1).when(known, 1).otherwise(0),
            F.when(before.rlike(CONTACT_WORDS), 1).otherwise(0), F.when(before.rlike(CODE_WORDS), -1).otherwise(0)]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that spans of each vote combination are personal, by expectation-maximisation.

    It starts from the majority vote. Labelers are taken as independent given the truth.
    """
    belief = np.clip(0.5 + 0.2 * patterns.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((len(patterns), 2))
        for c, weight in enumerate((counts * (1 - belief), counts * belief)):
            log[:, c] = np.log(weight.sum() + 1)
            for column in patterns.T:
                share = {v: (weight[column == v].sum() + 1) / (weight.sum() + 3) for v in (-1, 0, 1)}
                log[:, c] += [np.log(share[v]) for v in column]
        belief = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -30, 30)))
    return belief


def fit_classifier(patterns: np.ndarray, belief: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic model (the last is the constant) by Newton steps with a small penalty."""
    x = np.hstack([patterns, np.ones((len(patterns), 1))])
    w = np.zeros(x.shape[1])
    share = counts / counts.sum() * len(counts)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (belief - p)) - 0.05 * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    return w


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and two arrays of spans for every document: ``base``, of the
    strict patterns, and ``spans``, these and the accepted candidates.

    A null or empty text has none. Candidates that overlap a strict span are
    dropped. Repeated rows each get their spans; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    has = lambda sign: F.contains(F.col("text"), F.lit(sign))
    rows = with_spans(docs.select("doc_id", text), KINDS,
                      {"email": has("@"), "phone": has("+"), "spelled_email": has("(at)") | has("[at]") | has("(AT)") | has("[AT]")})
    good = {k: valid_spans(k) for k in KINDS}
    rows = rows.select("doc_id", "text", in_order({k: good[k] for k in BASE}).alias("base"),
                       in_order({k: good[k] for k in CANDIDATES}).alias("loose"))
    apart = F.filter("loose", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    before = lambda s: F.substring(F.col("text"), F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
    context = lambda spans: F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "value")], before(s).alias("before")))
    found = written(rows.select("doc_id", context(F.col("base")).alias("base"), context(apart).alias("loose")), "spans")

    table = (found.select(F.explode(F.concat("base", "loose")).alias("s"))
             .groupBy(*[v.alias(n) for v, n in zip(votes(F.col("s")), LABELERS)]).count().collect())  # at most 3 ** len(LABELERS)
    weights = [0.0] * len(LABELERS) + [-10.0]
    if table:
        patterns = np.array([[r[n] for n in LABELERS] for r in table], float)
        counts = np.array([r["count"] for r in table], float)
        weights = fit_classifier(patterns, estimate(patterns, counts), counts).tolist()

    def accepted(s: Column) -> Column:
        score = sum((v * F.lit(w) for v, w in zip(votes(s), weights)), F.lit(weights[-1]))
        return score > float(np.log(THRESHOLD / (1 - THRESHOLD)))

    every = F.concat("base", F.filter("loose", accepted))
    return found.select("doc_id", in_order({k: of_kind("base", k) for k in BASE}).alias("base"),
                        in_order({k: of_kind(every, k) for k in KINDS}).alias("spans"))


def digest(base: Column) -> Column:
    """SHA-256 of the listed spans."""
    return F.sha2(listed(base), 256)
