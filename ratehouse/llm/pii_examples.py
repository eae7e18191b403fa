"""Labelled training data for the default PII tagger. Extend or replace it with your own rows.

All names, numbers and secrets are synthetic. The tagger sees only their word shapes.
"""

import random
import re
from string import ascii_letters, digits

from pyspark.sql import DataFrame, SparkSession

from ratehouse.llm.pii_patterns import Span

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Value templates per PII kind. Placeholders: # is a digit, % a hexadecimal digit, and * a letter or digit.
VALUE_TEMPLATES = {
    "account": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "DE## #### #### #### #### ##",
        "GB##WEST##############",
        "FR#########################",
    ),
    "host": (
        "2001:db8::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
        "###.##.#.##",
        "##.###.###.##:####",
        "###.###.##.###",
    ),
    "identity": ("###-##-####", "QQ######C"),
    "mailbox": (
        "ann.lee##@mail#.example.com",
        "bo@example.org",
        "root@localhost",
        "ann [at] example [dot] com",
        "j.doe at example dot org",
        "kim(at)example.net",
    ),
    "name": (
        "Ann Lee",
        "Omar Haddad",
        "Maria del Campo",
        "Kowalski",
        "Jean-Luc Martin",
        "Priya K. Nair",
        "Chen",
        "Li Okonkwo",
        "Alexandra Wu",
        "Eve",
        "Sebastian Fairweather",
        "Ed Brandt",
        "Ingrid Olsen",
    ),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 32, "*" * 40, "xk_test_" + "*" * 24),
    "telephone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
# Cue phrases per PII kind. Names are labelled only in these contexts; other kinds also appear without one.
CONTEXT_TEMPLATES = {
    "account": ("card {}", "card number: {}", "IBAN {}", "pay into account {}"),
    "host": ("host {}", "IP address: {}", "logged in from {}"),
    "identity": ("SSN {}", "SSN: {}", "passport number {}"),
    "mailbox": ("write to {}", "my address is {}", "<{}>"),
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms {}",
        "Dr. {}",
        "Prof. {}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Sr. {}",
        "Sra. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "Kind regards, {}",
        "signed by {}",
    ),
    "secret": (
        'token = "{}"',
        "api_key={}",
        "password: {}",
        "Bearer {}",
        "the secret key is {}",
    ),
    "telephone": (
        "call {}",
        "Tel. {}",
        "phone: {}",
        "mobile number {}",
        "fax {}",
        "call me at {}",
    ),
}
# Hard negatives: phrases that look like PII but are not.
NON_PII_TEMPLATES = (
    "Version #.#.",
    "version #.##.#",
    "CC BY-NC #.#.",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "at ##:##",
    "##:##:##",
    "$#,###.##",
    "### ###",
    "in ####",
    "####-####",
    "pages ###-###",
    "#### and ####",
    "#.#####",
    "## ## ##",
    "######",
    "order number ##########",
    "invoice ####-#####",
    "ISBN ###-#-##-######-#",
    "commit " + "%" * 40,
    "(####)",
    "checksum " + "%" * 32,
    "https://example.com/docs/page-##",
    "www.example.org",
    "report_####_v#.pdf",
    "#rd",
    "A#",
    "New York",
    "the General Public License",
    "is Monday",
    "at Central Station",
    "the name of",
    "the key is lost",
    "a call for",
    "NOTE THIS WELL",
    "THE END",
    "Donaudampfschifffahrtsgesellschaft",
    "state-of-the-art",
    "the dot at",
    "internationalisations",
    "UNCHARACTERISTICALLY",
    "Dr. and",
    "dear old",
    "token of",
    "I am",
    "This is It.",
    "@handle",
)
FILLER_WORDS = (
    "a",
    "I",
    "of",
    "we",
    "it",
    "to",
    "in",
    "on",
    "is",
    "at",
    "by",
    "the",
    "and",
    "was",
    "for",
    "with",
    "from",
    "said",
    "later",
    "office",
    "morning",
    "together",
    "yesterday",
    "afterwards",
    "neighbourhood",
    "misunderstandings",
)

_ALPHABETS = {"#": digits, "%": "0123456789abcdef", "*": ascii_letters + digits}


def generate_labelled_lines(
    n_per_kind: int = 250, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate lines with one or two PII values in filler text, and about half as many negatives, some as headings."""
    rng = random.Random(seed)

    def fill_template(template: str) -> str:
        return re.sub("[#%*]", lambda match: rng.choice(_ALPHABETS[match[0]]), template)

    def sample_filler() -> str:
        word = rng.choice(FILLER_WORDS)
        variants = [
            word,
            f"{word}.",
            word.title(),
            f"{word.title()}.",
            fill_template(rng.choice(NON_PII_TEMPLATES)),
        ]
        return rng.choices(variants, [8, 2, 2, 1, 3])[0]

    def surround_with_filler(text: str, max_fillers: int) -> str:
        before, after = (
            [sample_filler() for _ in range(rng.randint(0, max_fillers))]
            for _ in range(2)
        )
        return " ".join([*before, text, *after])

    def sample_context(kind: str) -> str:
        return (
            rng.choice(CONTEXT_TEMPLATES[kind])
            if kind == "name" or rng.random() < 0.5
            else "{}"
        )

    def make_example(*kinds: str) -> tuple[str, list[Span]]:
        template = " ".join(map(sample_context, kinds))
        text, *suffixes = surround_with_filler(
            template + rng.choice(["", ".", f" {rng.choice(FILLER_WORDS)}"]), 3
        ).split("{}")
        spans = []
        for kind, suffix in zip(kinds, suffixes):
            value = fill_template(rng.choice(VALUE_TEMPLATES[kind]))
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix
        return text.upper() if rng.random() < 0.1 else text, spans

    positives = [
        make_example(kind) for kind in VALUE_TEMPLATES for _ in range(n_per_kind)
    ]
    # Without these pairs, the tagger would miss a value that is adjacent to another.
    positives += [
        make_example(first, second)
        for first in VALUE_TEMPLATES
        for second in VALUE_TEMPLATES
        for _ in range(n_per_kind // 25)
    ]
    case_fns = rng.choices(
        [str, str.title, str.upper], [4, 1, 1], k=len(positives) // 2
    )
    negatives = [
        case_fn(surround_with_filler(sample_filler(), 8)) for case_fn in case_fns
    ]
    # Without these negatives, a long run of capitalised words would be tagged as a single name.
    negatives += [
        case_fn(" ".join(rng.choices(FILLER_WORDS, k=100)))
        for case_fn in (str.title, str.upper) * 10
    ]
    negatives += [
        case_fn(f"{word} " * 100)
        for word in FILLER_WORDS
        for case_fn in (str.title, str.upper)
    ]
    return positives + [(text, []) for text in negatives]


def create_labelled_df(spark: SparkSession) -> DataFrame:
    """Return the output of ``generate_labelled_lines`` as a DataFrame with ``LABELLED_SCHEMA``."""
    return spark.createDataFrame(generate_labelled_lines(), LABELLED_SCHEMA)
