"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs,
digits, schemes and words that announce an identifier.  At each anchor a
small parser expands to the boundaries of an email address, IP address,
card number, phone number, login in a web address, or account number, and
validates it.  Spans are in characters (code points), end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

# Words that announce an account, in lower case.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "cuenta", "compte", "passport", "ssn")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/:@?#]+:[^\s/@?#]+@[^\s/?#]+")
ACCOUNT = re.compile(r"\W{0,3}(?:(?:no|number|nr)\W{1,3})?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){10,30}|[0-9](?:[ -]?[0-9]){6,16})(?![A-Za-z0-9])", re.IGNORECASE)

Span = tuple[str, int, int]


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, cues in (("email", "@"), ("digit", "0123456789"), ("phone", "+"), ("login", ("://",)), ("account", ACCOUNT_CUES)):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban(text: str) -> bool:
    """The remainder check of international account numbers."""
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    """Expand left over the local part, no further than the end of the last address, and right over the domain."""
    domain, start = DOMAIN.match(text, at), at
    while domain and start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    return (start, domain.end()) if domain and start < at else None


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in found.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = _digits(found)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


class Finder:
    """Finds the spans of one text after another."""

    def __init__(self) -> None:
        self.anchors = _anchors()

    def __call__(self, text: str | None) -> list[Span]:
        """All spans by start and then kind.  A candidate that fails its check is passed over as a whole."""
        text, spans = text or "", []
        # Lower-casing must keep positions, which holds for ASCII but not for every letter.
        lower, free = text.lower(), dict.fromkeys(KINDS, 0)
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)

        def take(kind: str, start: int, end: int, valid: bool = True) -> None:
            free[kind] = end
            if valid:
                spans.append((kind, start, end))

        for last, (cue, length) in self.anchors.iter(lower):
            at = last - length + 1
            if cue == "email" and at >= free["email"] and (found := _email(text, at, free["email"])):
                take("email", *found)
            elif cue == "digit":
                # Where an address does not begin with a run of digits, none begins later in that run.
                if at >= free["ip"] and not (at and "0" <= text[at - 1] <= "9") and (run := IP.match(text, at)):
                    take("ip", at, run.end(), _valid("ip", run[0]))
                if at >= free["card"] and (run := CARD.match(text, at)):
                    take("card", at, run.end(), _valid("card", run[0]))
            elif cue == "phone" and at >= free["phone"] and (run := PHONE.match(text, at)):
                take("phone", at, run.end(), _valid("phone", run[0]))
            elif cue == "login" and at >= free["login"] and (run := LOGIN.match(text, at)):
                take("login", at + 3, run.end())
            elif cue == "account" and at >= free["account"] and not text[at - 1 : at].isalnum() and (run := ACCOUNT.match(text, last + 1)):
                number = re.sub(r"[ -]", "", run[1])
                take("account", run.start(1), run.end(1), number.isdigit() or iban(number.upper()))
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Count and locate personal data in every whole text.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (digest of the spans of those four kinds, written
    kind:start:end and joined by commas) and ``spans`` (all kinds, joined
    likewise).  A null text counts as empty: zero counts, the digest of an
    empty string and no spans.
    """
    columns = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = Finder()
        for texts in batches:
            rows = []
            for text in texts:
                spans = find(text)
                base = [s for s in spans if s[0] in BASE_KINDS]
                counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col("doc_id").cast("long"), found("text").alias("found")).select("doc_id", "found.*")
