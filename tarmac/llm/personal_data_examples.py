"""Generate labelled spans for an unlabelled corpus by injecting synthetic PII into snippets of its text.

No real personal data is used; all values are generated at random from the formats below. A similar number of
non-PII values are injected as negatives, especially long numbers that resemble PII: timestamps, amounts, ISBNs
and number sequences.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

# Format placeholders: 9 is a digit, n a digit from 2 to 9, c a card number's first digit, x a hex digit, Z an
# uppercase letter or digit, z any letter or digit, and w a word. ~ is a space, dot or hyphen, chosen once per value.
# Text in braces is literal.
FORMATS = {
    "email": (
        "w@w.{com}",
        "w.w@w.org",
        "w.99@w9.w.{com}",
        "w_w9@w.{co.uk}",
        "w+w@w-w.{net}",
        "w [at] w [dot] {com}",
        "w.w(at)w.org",
        "w[at]w[dot]w",
        "w.w (at) w (dot) de",
    ),
    "ip": (
        "199.99.199.9",
        "99.199.99.199",
        "9.99.9.99",
        "199.199.199.199",
        "2xxx:xxx:xxxx:x:xxxx:xxxx:xx:xxxx",
        "2xxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx",
        "2xxx:xxxx:xx::xxxx:xxx",
    ),
    "card": (
        "9" * 16,
        "9" * 16,
        "3" + "9" * 14,
        "c999 9999 9999 9999",
        "c999-9999-9999-9999",
        "3999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "(n99) 999~9999",
        "n99-999-9999",
        "n99.999.9999",
        "1-n99-999-9999",
        "+99 99~9999~9999",
        "+99999999999",
        "0n99 9999999",
        "0n~99~99~99~99",
        "0n9~9999~9999",
        "0n99~999~999",
        "0n9~999~9999",
        "01999 999999",
        "(0n) 9999~9999",
        "(0n99) 999~9999",
        "00n9~99~99999999",
        "0n9~999~99~99",
    ),
    "secret": (
        "x" * 40,
        "x" * 40,
        "x" * 32,
        "sk-" + "z" * 32,
        "ghp_" + "z" * 36,
        "AKIA" + "Z" * 16,
        "w_" + "z" * 24,
    ),
}
# Context words that precede a value of each PII kind.
CUES = {
    "email": ("mail", "e-mail", "write to"),
    "ip": ("IP", "host", "from"),
    "card": ("card", "card number", "Visa", "paid with"),
    "phone": (
        "call",
        "dial",
        "phone",
        "phone",
        "tel",
        "tél",
        "telephone",
        "téléphone",
        "Telefon",
        "teléfono",
        "mobile",
        "cell",
        "fax",
    ),
    "secret": ("token", "key", "secret", "password"),
}
# Number formats that count as PII only when preceded by a phone cue.
AMBIGUOUS_FORMATS = (
    "n99 999 9999",
    "n99 999 999",
    "n999999999",
    "n9999999999",
    "n99 99 99 99",
)
# Context words that precede a non-PII number.
NON_PII_CUES = (
    "ISBN",
    "order",
    "number",
    "invoice",
    "ref",
    "no",
    "id",
    "serial",
    "total",
    "version",
    "at",
    "of",
    "to",
    "about",
)
# Negative examples: values with digits or symbols that are not PII.
NON_PII_FORMATS = (
    "9",
    "99",
    "999",
    "1999",
    "2099",
    "9.9",
    "9.9.",
    "99.99",
    "9.99.9",
    "v9.9",
    "$99.99",
    "99%",
    "1999-2009",
    "99999",
    "w9",
    "#xxxxxx",
    "@w",
    "(1999)",
    "BY-NC 9.9",
    "https://w.{com}/w/999",
    "{www}.w.org",
    "w.w",
    "w-w",
    "w_w",
    "[w]",
    "(w)",
    "at",
    "{token} = w",
    "99999-9999",
    "99(9), 999-999",
    "999-999 (1999)",
    "(1999-2009)",
    "n9.9.99999.9999",
    "978-9-99-999999-9",
    "978-9-9999-9999-9",
    "979~99~99999~99~9",
    "9789999999999",
    "9-999-99999-9",
    "9-99-999999-9",
    "10.9999/w.2099.99.999",
    "ZZZ-2099-999999",
    "https://w.org/w/9999999999",
    "xxxxxxxx-xxxx-4xxx-xxxx-xxxxxxxxxxxx",
)
DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d-%m-%Y",
    "%Y.%m.%d",
    "%Y%m%d",
    "%d.%m.%y",
    "%d %b %Y",
)
TIME_FORMATS = (
    "",
    " %H:%M",
    " %H:%M:%S",
    "T%H:%M:%SZ",
    " %H:%M:%S.%f",
    " %H.%M",
    "-%H%M",
    " %H:%M:%S +0100",
)
# Delimiters placed immediately before and after a value.
DELIMITER_PAIRS = (
    *[(" ", " ")] * 6,
    (" ", ". "),
    (" ", ", "),
    (" ", ".\n"),
    ("\n", " "),
    (" ", "\n"),
    (" (", ") "),
    (" <", "> "),
    (' = "', '" '),
    (': "', '", '),
    (": ", "; "),
    ("=", "&"),
    (" | ", " | "),
    (" '", "' "),
    (" ", "? "),
)

_ALPHABETS = {
    "9": string.digits,
    "n": string.digits[2:],
    "c": "3456",
    "x": "0123456789abcdef",
    "Z": string.ascii_uppercase + string.digits,
    "z": string.ascii_letters + string.digits,
}
_FORMAT_PART = re.compile(r"\{(.*?)\}|.")
_POSSIBLE_PII = re.compile(r"(?<!\S)[^\s\d@]*+[\d@]\S*+")

Span = tuple[str, int, int]


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with their (kind, start, end) spans. Background words containing a digit or @ are dropped."""
    rng = random.Random(seed)
    tokenized_texts = [
        words
        for text in backgrounds
        if len(words := _POSSIBLE_PII.sub("", text).split(" ")) > 1
    ]
    vocabulary = [
        word.lower()
        for words in tokenized_texts
        for word in words[:20]
        if word.isalpha() and len(word) < 14
    ]

    def sample_word() -> str:
        if vocabulary and rng.random() < 0.6:
            return rng.choice(vocabulary)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12)))

    def render(template: str) -> str:
        alphabets = _ALPHABETS | {"~": rng.choice("  .-")}
        parts = _FORMAT_PART.finditer(template)
        return "".join(
            p[1]
            or (sample_word() if p[0] == "w" else rng.choice(alphabets.get(p[0], p[0])))
            for p in parts
        )

    def sample_cue(words: Sequence[str], probability: float) -> str:
        cue = rng.choice([str, str, str.capitalize])(rng.choice(words)) + rng.choice(
            [" ", " ", ": ", ". "]
        )
        return cue if rng.random() < probability else ""

    def sample_labelled_value() -> tuple[str, str, str | None]:
        """Return a random (cue, value, kind) tuple, where kind is None for non-PII values."""
        kind = rng.choice([*FORMATS, "phone", *[None] * 7])
        rand = rng.random()
        if kind == "phone" and rand < 0.25:
            return (
                sample_cue(CUES[kind], 1),
                render(rng.choice(AMBIGUOUS_FORMATS)),
                kind,
            )
        if kind:
            return sample_cue(CUES[kind], 0.3), render(rng.choice(FORMATS[kind])), kind
        if rand < 0.45:
            return (
                sample_cue(NON_PII_CUES, 0.3),
                render(
                    rng.choice(AMBIGUOUS_FORMATS if rand < 0.1 else NON_PII_FORMATS)
                ),
                None,
            )
        return (
            sample_cue(NON_PII_CUES, 0.3),
            rng.choice([_random_datetime, _random_amount, _random_number_sequence])(
                rng
            ),
            None,
        )

    def sample_background() -> str:
        words = (
            rng.choice(tokenized_texts)
            if tokenized_texts and rng.random() < 0.7
            else []
        )
        size = rng.choice((0, 1, 1, 2, 3, 8))
        start = rng.randrange(len(words) or 1)
        return " ".join(
            words[start : start + size] or [sample_word() for _ in range(size)]
        )

    for _ in range(count):
        text, spans = sample_background(), []
        for _ in range(rng.randint(1, 3)):
            prefix, suffix = rng.choice(DELIMITER_PAIRS)
            if rng.random() < 0.2:
                suffix = (
                    suffix.rstrip() + rng.choice("!#$%&*") * rng.randint(1, 3) + " "
                )
            cue, value, kind = sample_labelled_value()
            text += (prefix if text else prefix.lstrip()) + cue
            spans += [(kind, len(text), len(text) + len(value))] * bool(kind)
            text += value + suffix + sample_background()
        upper_text = text.upper()
        yield (
            upper_text
            if rng.random() < 0.08 and len(upper_text) == len(text)
            else text.rstrip()
        ), spans


def _random_datetime(draw: random.Random) -> str:
    """Return a random date or date range, optionally including times."""
    datetime_format = draw.choice(DATE_FORMATS) + draw.choice(TIME_FORMATS)
    timestamps = [
        datetime(1960, 1, 1) + timedelta(days=draw.uniform(0, 28_000))
        for _ in range(draw.choice([1, 1, 2]))
    ]
    return draw.choice([" - ", " "]).join(
        timestamp.strftime(datetime_format) for timestamp in timestamps
    )


def _random_amount(draw: random.Random) -> str:
    """Return a high-precision decimal, or a large number with optional thousands separators."""
    if draw.random() < 0.35:
        return f"{draw.choice([1, 1, -1]) * 10 ** draw.uniform(-3, 3):.{draw.randint(5, 20)}f}"
    integer_part = f"{int(10 ** draw.uniform(5, 13)):,}".replace(
        ",", draw.choice([",", ".", " ", " ", ""])
    )
    return integer_part + draw.choice(["", "", "", f".{draw.randrange(100):02}"])


def _random_number_sequence(draw: random.Random) -> str:
    """Return a delimited sequence of years, powers of two, decimals or integers."""
    count = draw.randint(3, 7)
    year = draw.randint(1700, 2030)
    precision = draw.randint(1, 6)
    step, min_exponent, max_exponent = draw.choice([1, 1, 4, 10]), *sorted(
        draw.uniform(0, 3.4) for _ in range(2)
    )
    sequences = (
        range(year, year + step * count, step),
        [2 ** (precision + step + i) for i in range(count)],
        [
            f"{draw.choice([1, 1, 1, -1]) * 10 ** draw.uniform(-1, 2.2):.{precision}f}"
            for _ in range(count - 1)
        ],
        *[
            [
                int(10 ** draw.uniform(min_exponent, max_exponent))
                for _ in range(count + 1)
            ]
        ]
        * 2,
    )
    return draw.choice([" ", " ", " ", " ", ", ", " - "]).join(
        map(str, draw.choice(sequences))
    )
