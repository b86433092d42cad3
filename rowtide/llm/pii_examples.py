"""Synthetic training data for an unlabelled corpus: fake PII and hard negatives inserted into its own passages."""

import random
import re
import string
from collections.abc import Sequence

from rowtide.llm.tagger import Example, Span

EXAMPLE_LENGTH = 80

# Templates for each kind of PII. Placeholders: 9 is a digit, N a number up to 255, H up to four hex digits,
# A an uppercase letter and W a word.
PII_TEMPLATES = {
    "email": (
        *("W@W.com", "W.W@W.W.org", "W.99@W9.W.com", "W_W9@W-W.de", "W+W@W.co.uk"),
        *("W[at]W[dot]com", "W (at) W.net"),
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N.N.N.N", "H:H:H:H:H:H:H:H", "H:H::H:H"),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        *("+9 (999) 999-9999", "(999) 999-9999", "999-999-9999"),
        *("+99 99 9999 9999", "+99999999999", "+9-999-999-9999"),
    ),
    "ssn": ("999-99-9999",),
    "iban": (
        "AA99 9999 9999 9999 9999 99",
        "AA99999999999999999999",
        "AA99 AAAA 9999 9999 9999 99",
    ),
}

# Non-PII values (numbers, dates, versions, URLs and keys), using the same placeholders.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "9",
        "99",
        "N",
        "9999",
        "99999",
        "9999999",
        "N N",
        "9.9",
        "9.9.",
        "v9.99.9",
        "$N.99",
        "9,999,999",
        "99%",
    ),
    *(
        "(9999)",
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "9999-9999",
        "N-N",
        "99:99",
        "99:99:99",
    ),
    *("+99", "AA AA-AA 9.9.", "AA99"),
    *(
        "W9",
        "@W",
        "W.com",
        "https://W.W.org/W/9999",
        "W_W",
        "W-W",
        "(W)",
        "[N]",
        'W = "HHHHHHHHHHH"',
        "HHHHHHHH",
    ),
)

# Ensures there is text to insert values into when the corpus provides none.
_FALLBACK_PASSAGE = "Please write to us, or call the office, if any of these details have changed. We will reply soon."
_PREFIXES = ("", "", "", "", "", "", "", "", "(", "<", '"', "W: ", "W=")
_SUFFIXES = ("", "", "", "", "", "", ".", ",", ")", ">", '"', ";")
_SEPARATORS = "     \n"


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def sample_word() -> str:
        if rng.random() < 0.5:
            return rng.choice(words)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "A": lambda: rng.choice(string.ascii_uppercase),
        "W": sample_word,
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_example(
    corpus_text: str, words: Sequence[str], rng: random.Random
) -> Example:
    def sample_snippet(length: int) -> str:
        start = rng.randrange(len(corpus_text) - EXAMPLE_LENGTH)
        return (corpus_text[start : start + length] + rng.choice(_SEPARATORS))[1:]

    text = sample_snippet(max(rng.randint(-4, EXAMPLE_LENGTH // 2), 0))
    spans = []
    for _ in range(rng.choice((1, 1, 2, 3))):
        kind = rng.choice([*PII_TEMPLATES, "email", "phone", None, None, None, None])
        prefix, value = (
            _fill_template(rng.choice(templates), words, rng)
            for templates in (
                _PREFIXES,
                PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES),
            )
        )
        if len(text + prefix + value) > EXAMPLE_LENGTH:
            break
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        suffix = (
            rng.choice(_SUFFIXES)
            if rng.random() < 0.85
            else rng.choice("!#$%&*?|") * rng.randint(1, 3)
        )
        text += (
            prefix
            + value
            + suffix
            + rng.choice(_SEPARATORS)
            + sample_snippet(max(rng.randint(-8, 12), 0))
        )
    if rng.random() < 0.9:
        text += sample_snippet(EXAMPLE_LENGTH)
    if rng.random() < 0.08:
        text = text.encode().upper().decode()
    return Example(text[:EXAMPLE_LENGTH], spans)


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate short examples that each mix snippets of `passages` with up to three PII values or hard negatives.

    Tokens containing a digit or an @ are removed from the passages first, since they could be unlabelled PII.
    """
    tokens = " ".join([*passages, _FALLBACK_PASSAGE]).split(" ")
    corpus_text = " ".join(token for token in tokens if not re.search("[0-9@]", token))
    words = re.findall(r"\b[a-z]{2,12}\b", corpus_text)
    rng = random.Random(seed)
    return [_generate_example(corpus_text, words, rng) for _ in range(num_examples)]
