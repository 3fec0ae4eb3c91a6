"""Synthetic labelled findings for bootstrapping a secret scanner when no reviewed findings exist.

Random credentials and hard negatives are injected into corpus passages, then extracted as findings
using the scanner's own patterns. None of the values is a real credential.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import bounded_sample
from skyledger.llm.secret_scan import CHARS_AFTER, CHARS_BEFORE, find_candidates
from skyledger.llm.tasks import Columns, map_batches, normalized_text

_FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_BASE64_URL = _BASE62 + "-_"

# Published access token formats: prefix, alphabet and length of the random part.
_TOKEN_FORMATS = (
    ("AIza", _BASE64_URL, 35),
    ("AKIA", _BASE32, 16),
    ("ASIA", _BASE32, 16),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE64_URL, 20),
    ("hf_", _BASE62, 34),
    ("npm_", _BASE62, 36),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 48),
)
# Config keys for secrets, and for non-secret values with the same format.
_SECRET_NAMES = """
    access_key access_token api_key apikey auth auth_token client_secret credentials db_pass db_password
    encryption_key pass passphrase passwd password private_key pwd secret secret_key signing_key token
""".split()
_NON_SECRET_NAMES = """
    build cache_key checksum commit digest etag file fingerprint id image integrity md5 order_id path
    public_key request_id revision serial sha1 sha256 sort_key trace_id uuid version
""".split()
# Templates for config assignments, and for phrases containing a secret or non-secret value.
_ASSIGNMENT_TEMPLATES = (
    "{0}={1}",
    "{0} = {1}",
    '{0} = "{1}"',
    "{0}='{1}'",
    "{0}: {1}",
    '"{0}": "{1}",',
    "export {0}={1}",
)
_SECRET_PHRASES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "my password is {}",
    "--token {}",
)
_NON_SECRET_PHRASES = (
    "{}",
    "commit {}",
    "see ticket {}",
    "https://example.org/files/{}",
    "{}.png",
    "tracking number {}",
)
# Vocabulary for generating names, placeholders and weak passwords.
_WORDS = """
    account blue change client config data default dragon example field here home insert main market monkey
    none orange placeholder required river sample server string summer test user value winter your
""".split()


def generate_synthetic_findings(
    docs: DataFrame, plantings: int = 10_000, max_passages: int = 2_000
) -> DataFrame:
    """Generate findings for `secret_scan.fit` from ``plantings`` injected values, about half of them secrets.

    Context comes from 48-character passages of at most ``max_passages`` documents, sampled by
    hash. Empty input produces findings with no surrounding passage.
    """
    width = CHARS_BEFORE + CHARS_AFTER
    text = normalized_text()
    start = 1 + F.pmod(F.hash("doc_id"), F.greatest(F.length(text) - width, F.lit(1)))
    passages_df = docs.select(
        "doc_id", F.substring(text, start, F.lit(width)).alias("passage")
    )
    passages = [
        "",
        *(
            row.passage
            for row in bounded_sample(
                passages_df, max_passages, "doc_id", "passage"
            ).collect()
        ),
    ]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            examples = [
                _generate_example(random.Random(seed), passages)
                for seed in batch["id"].to_pylist()
            ]
            texts, value_spans, labels = zip(*examples)
            findings = [
                (candidate.kind, *candidate.in_context(text), labels[row])
                for row, text, candidate in find_candidates(pa.array(texts))
                if candidate.value_start < value_spans[row].stop
                and candidate.end > value_spans[row].start
            ]
            if findings:
                yield list(zip(*findings))

    return map_batches(
        docs.sparkSession.range(plantings), _FINDINGS_SCHEMA, generate_batches
    )


def _generate_example(
    draw: random.Random, passages: list[str]
) -> tuple[str, range, bool]:
    """Return an example text, the span of its injected value, and whether that value is a secret."""
    is_secret = draw.random() < 0.45
    phrase, value = (
        _generate_secret(draw) if is_secret else _generate_hard_negative(draw)
    )
    passage = draw.choice(passages) if draw.random() < 0.85 else ""
    before = passage and passage[:CHARS_BEFORE] + draw.choice("  \n")
    after = passage and draw.choice((" ", "\n", ". ")) + passage[CHARS_BEFORE:]
    start = len(before) + phrase.rindex(value)
    return before + phrase + after, range(start, start + len(value)), is_secret


def _generate_secret(draw: random.Random) -> tuple[str, str]:
    variant = draw.choices(
        ("token", "setting", "phrase", "url", "block"), (25, 52, 12, 8, 3)
    )[0]
    if variant == "token":
        prefix, alphabet, length = draw.choice(_TOKEN_FORMATS)
        value = prefix + _random_string(draw, alphabet, length)
        return (
            draw.choice(
                (
                    value,
                    _random_assignment(draw, _SECRET_NAMES + _NON_SECRET_NAMES, value),
                )
            ),
            value,
        )
    if variant == "block":
        return _random_pem_block(
            draw, draw.choice(("", "RSA ", "EC ", "OPENSSH ")) + "PRIVATE KEY"
        )
    if variant == "phrase":
        value = _random_opaque_value(draw)
        return draw.choice(_SECRET_PHRASES).format(value), value
    value = draw.choice((_random_opaque_value, _random_password))(draw)
    return (
        _random_url(draw, value)
        if variant == "url"
        else _random_assignment(draw, _SECRET_NAMES, value)
    ), value


def _generate_hard_negative(draw: random.Random) -> tuple[str, str]:
    variant = draw.choices(
        ("placeholder", "setting", "phrase", "url", "block"), (30, 35, 27, 5, 3)
    )[0]
    if variant == "block":
        return _random_pem_block(
            draw, draw.choice(("CERTIFICATE", "PUBLIC KEY", "PGP SIGNATURE"))
        )
    if variant in ("placeholder", "url"):
        value = _random_placeholder(draw)
        return (
            _random_url(draw, value)
            if variant == "url"
            else _random_assignment(draw, _SECRET_NAMES, value)
        ), value
    value = draw.choice(
        (_random_opaque_value, _random_opaque_value, _random_identifier)
    )(draw)
    if variant == "phrase":
        return draw.choice(_NON_SECRET_PHRASES).format(value), value
    return _random_assignment(draw, _NON_SECRET_NAMES, value), value


def _random_string(draw: random.Random, alphabet: str, length: int) -> str:
    return "".join(draw.choices(alphabet, k=length))


def _random_opaque_value(draw: random.Random) -> str:
    """Generate a value that could be either a key or a checksum, depending on context."""
    if draw.random() < 0.1:
        return str(uuid.UUID(int=draw.getrandbits(128), version=4))
    alphabet = draw.choice((_HEX, _HEX, _BASE32, _BASE62, _BASE64, _BASE64_URL))
    return _random_string(draw, alphabet, draw.choice((16, 18, 20, 24, 32, 40, 44, 64)))


def _random_password(draw: random.Random) -> str:
    if draw.random() < 0.5:
        return _random_string(draw, _BASE62 + "!#$%&*", draw.randint(8, 20))
    word = draw.choice(
        (draw.choice(_WORDS), _random_string(draw, string.ascii_lowercase, 6))
    )
    return (
        draw.choice((word, word.title()))
        + str(draw.randint(10, 9999))
        + draw.choice(("", "!", "#x", "$"))
    )


def _random_placeholder(draw: random.Random) -> str:
    word = draw.choice(_WORDS)
    name = draw.choice(_SECRET_NAMES)
    return draw.choice(
        (
            draw.choice("xX*0.") * draw.randint(8, 40),
            f"{word}_{name}_here".upper(),
            f"<{word}-{name}>",
            f"${{{name.upper()}}}",
            f"{draw.choice(('self', 'settings', 'os.environ', 'process.env'))}.{name}",
            f"get_{name}()",
            word + draw.choice(("", "_", "-")) + draw.choice(_WORDS),
            word,
        )
    )


def _random_identifier(draw: random.Random) -> str:
    parts = [
        *draw.sample(_WORDS, 3),
        draw.choice(("v", "", "x")) + str(draw.randint(1, 2030)),
    ]
    draw.shuffle(parts)
    separator = draw.choice(("_", "-", "/", ""))
    return separator.join(parts if separator else map(str.title, parts))


def _random_assignment(draw: random.Random, names: list[str], value: str) -> str:
    name = draw.choice(("", "", draw.choice(_WORDS) + "_")) + draw.choice(names)
    return draw.choice(_ASSIGNMENT_TEMPLATES).format(
        draw.choice((name, name, name.upper(), name.title().replace("_", ""))), value
    )


def _random_url(draw: random.Random, password: str) -> str:
    scheme = draw.choice(("amqp", "https", "mongodb", "mysql", "postgres", "redis"))
    return f"{scheme}://{draw.choice(_WORDS)}:{password}@db{draw.randint(1, 9)}.invalid"


def _random_pem_block(draw: random.Random, label: str) -> tuple[str, str]:
    value = "\n".join(
        _random_string(draw, _BASE64, 64) for _ in range(draw.randint(1, 3))
    )
    return f"-----BEGIN {label}-----\n{value}\n-----END {label}-----", value
