"""Finding secrets in whole texts, and redacting them.

Three known shapes are matched by pattern: assignments to credential-like
names, cloud access keys and long hexadecimal strings.  Other random strings
give themselves away by token efficiency: a byte-pair vocabulary packs several
characters of natural writing into a token, but barely more than one of a
random string.  Digests and identifiers of a known shape are random too, yet
no secrets; the efficiency test leaves them out.  Paths and compounds of short
words encode badly as a whole, so their parts are judged one by one.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import text_function
from fleetwatch.llm.tokens import ByteTokens, byte_tokens, tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What an assignment must contain, to skip the pattern on most texts.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGNED = 6

#: Unbroken strings that the efficiency test looks at.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Characters per token below which a string counts as random.
EFFICIENCY = 1.9
#: Digests (MD5, SHA-1, SHA-2) in hexadecimal, or in base64 after their name, UUIDs and strings without a letter.
KNOWN = re.compile(r"""[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}
                       |[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+
                       |md5[-=][A-Za-z0-9+/_-]{22}={0,2}|sha1[-=][A-Za-z0-9+/_-]{27}=?|sha256[-=][A-Za-z0-9+/_-]{43}=?
                       |sha384[-=][A-Za-z0-9+/_-]{64}|sha512[-=][A-Za-z0-9+/_-]{86}={0,2}""", re.VERBOSE)

#: What parts the words of a path or compound.
SEPARATORS = re.compile(r"[+/_=-]+")
#: A number, or a word with a short number behind it, as in host names, versions and times.
NUMBERED = re.compile(r"([A-Z]?[a-z]*|[A-Z]+)[0-9]{1,4}|[0-9]+")
#: Letters from which a part that isn't a word makes the whole string random.
ODD_PART = 8

KINDS = ("assign", "access", "hex", "random")


def is_random(string: str, tokens: ByteTokens, efficiency: float = EFFICIENCY) -> bool:
    """Whether a string encodes too badly for writing.  One of several parts is
    spared if most of it stands in numbers and words (single tokens, or parts
    that encode well) and the other parts are short."""
    def odd(part: str) -> bool:
        numbered = NUMBERED.fullmatch(part)
        word = (numbered[1] or "") if numbered else part
        n = len(tokens.ids(word)) if word else 0
        return n > 1 and len(word) < efficiency * n

    if len(string) >= efficiency * len(tokens.ids(string)):
        return False
    parts = [p for p in SEPARATORS.split(string) if p]
    sizes = [len(p) for p in parts if odd(p)]
    return len(parts) < 2 or 2 * sum(sizes) > sum(map(len, parts)) or max(sizes, default=0) >= ODD_PART


def find_secrets(text: str, tokens: ByteTokens, efficiency: float = EFFICIENCY) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, sorted; kinds index ``KINDS``.  A
    random string is reported only where no known shape overlaps it."""
    spans = []
    raw = text.encode("utf-8", "replace").lower()
    if any(n in raw for n in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(spans)
    at = 0
    for m in STRING.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if (at == len(known) or known[at][0] >= m.end()) and not KNOWN.fullmatch(m[0]):
            if is_random(m[0], tokens, efficiency):
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def secret_spans(docs: DataFrame, vocabulary: str = VOCABULARY, folder: str | None = None,
                 efficiency: float = EFFICIENCY) -> DataFrame:
    """One row per row of ``docs``: how many secrets of each kind its text
    (null: empty) holds, a digest of the spans of known shape, and all spans as
    ``kind:start:end`` in code points, end exclusive."""
    def scan(text: str) -> tuple:
        spans = find_secrets(text, byte_tokens(tokenizer_file(vocabulary, folder)), efficiency)
        kinds = [k for _, k, _ in spans]
        base = _written([s for s in spans if s[1] < 3])
        return *map(kinds.count, range(4)), hashlib.sha256(base.encode()).hexdigest(), _written(spans)

    found = text_function(scan, "n_assign long, n_access long, n_hex long, n_random long, "
                                "base_sha256 string, spans string")
    return docs.select("doc_id", found("text").alias("s")).select("doc_id", "s.*")


def redacted(text: Column, vocabulary: str = VOCABULARY, folder: str | None = None,
             efficiency: float = EFFICIENCY) -> Column:
    """The text with every secret replaced by ``[secret]``; overlapping spans
    become one.  Null stays null."""
    def clean(text: str) -> tuple:
        out, end = [], 0
        for a, _, b in find_secrets(text, byte_tokens(tokenizer_file(vocabulary, folder)), efficiency):
            if a >= end:
                out += [text[end:a], "[secret]"]
            end = max(end, b)
        return ("".join([*out, text[end:]]),)

    return F.when(text.isNotNull(), text_function(clean, "text string")(text)["text"])
