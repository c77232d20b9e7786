"""A small synthetic test dataset with a high proportion of edge cases."""

import math
import random
from datetime import datetime, timedelta

SUFFIXES = ["", "", "", "s", "ing", "ed", "ation", "ness", "ly", "ies"]
EDGE_CASE_WORDS = [
    "",
    "a,b",
    ",",
    "Zorbs",
    "ZORB",
    "é",
    "é",
    "ゾ",
    "ｚ",
    "𐐨s",
    'a"b',
    "a-b",
    "<a>",
]
LABELS = ["nsubj", "dobj", "amod", "amod", "", "b-c", "x,y", "Dobj"]
COUNTS = ["1", "2", "3", "7", "14", "60", "+12", "007", "123456789"]
YEARS = [
    "1923,4",
    "1990,10",
    "1950,1",
    "1949,0",
    "0007,2",
    "199,1",
    "2000,",
    "2001,1234567890123",
]

# Deliberately malformed lines and borderline valid ones.
EDGE_CASE_LINES = [
    None,
    "",
    "\t\t",
    "a\ta/N/x/0",
    "a\ta/N/x/0\t\t\t",
    "a\ta/N/x/0\t\t1999,1",
    "a\t\t3",
    "a\t \t3",
    "a\ta/N/x\t3",
    "a\ta/N/x//\t3",
    "a\t a/N/x/0\t3",
    "a\ta/N/x/0  b/N/x/1\t3",
    "a\ta/N/x/0\t 3",
    "a\ta/N/x/0\t3.0",
    "a\ta/N/x/0\t3 ",
    "a\ta/N/x/0\t٣",
    "a\ta/N/x/0\t9223372036854775808",
    "a\ta/N/x//5\t3",
    "a\ta/b/N/x/0\t3",
    "a\ta/N/x/1234567890\t3",
    "a\ta/N/x/-1\t3",
    "a\ta/N/x/1\u0085\t3",
    "a\ta/N/x/0 /N/x/1\t3",
    "a\ta/N/x/0 /N/x/1  \t3",
    "\t/N/x/1\t3",
    "self\tself/N/x/1/extra  \t5\t\t1999,5",
    "far\tfar/N/x/999999999 b///000000001\t2",
    "void\tvoid/V/ROOT/0 never/N/dobj/1\t0",
    "debt\tdebt/V/ROOT/0 loss/N/dobj/1 zorb/N/amod/1\t-4",
    "even\teven/V/ROOT/0 up/N/dobj/1\t3",
    "even\teven/V/ROOT/0 down/N/dobj/1\t-3",
    "mirror\tmirror/V/ROOT/0 up/N/dobj/1\t-3",
    "twin\ttwin/V/ROOT/0 a-b/N/c/1 a/N/b-c/1 a/N/b-c/1\t2",
]
EDGE_CASE_HEADS = [
    "self",
    "far",
    "void",
    "debt",
    "even",
    "mirror",
    "twin",
    "absent",
    " padded ",
    "a\\b",
]
EDGE_CASE_GOLD_LINES = [
    None,
    "",
    "a",
    "a\tb",
    "a\tb\t",
    "a\tb\tTrue\tx",
    "a\tb\tTrue\t\t",
    "\t\tTRUE",
]
EDGE_CASE_NUMBERS = [
    "NaN",
    "Infinity",
    "-Infinity",
    "-0.0",
    "0",
    "1e999",
    "-3.1E-4",
    "1.2e+7",
    "007",
]
EDGE_CASE_SCORES = [None, math.nan, 0.5, 0.0, -0.0, 1.0, 1.5, -0.1, math.inf]

# The two days from this timestamp span the start of daylight saving time in New York.
START_TIME = datetime(2024, 3, 9, 12)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table.

    The data is skewed: one head word accounts for a third of the corpus and of the gold pairs.
    """
    rng = random.Random(seed)
    onsets = ("pl", "kr", "sn", "v", "m")
    rhymes = ("onik", "avot", "elup")
    roots = ["zorb"] + [onset + rhyme for onset in onsets for rhyme in rhymes]

    def generate_word() -> str:
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_WORDS)
        return rng.choice(roots) + rng.choice(SUFFIXES)

    def generate_skewed_word() -> str:
        return "zorb" if rng.random() < 1 / 3 else generate_word()

    def generate_query_word() -> str | None:
        return (
            rng.choice([None, *EDGE_CASE_HEADS])
            if rng.random() < 0.25
            else generate_skewed_word()
        )

    def generate_arc_line(word_prefix: str = "") -> str:
        head = generate_skewed_word()
        n_dependents = rng.randint(1, 4)
        tokens = [f"{head}/V/ROOT/0"] + [
            f"{word_prefix}{generate_word()}/N/{rng.choice(LABELS)}/{rng.choice([1, 1, 1, 2, n_dependents + 2])}"
            for _ in range(n_dependents)
        ]
        count = rng.choice(COUNTS[:-1] if rng.random() < 0.999 else COUNTS)
        return "\t".join(
            [head, " ".join(tokens), count, *rng.sample(YEARS, rng.randint(0, 3))]
        )

    def generate_timestamp() -> datetime:
        return START_TIME + timedelta(
            minutes=30 * rng.randrange(96), microseconds=rng.choice([0, -1])
        )

    lines = (
        [generate_arc_line() for _ in range(700)]
        + EDGE_CASE_LINES
        + ["zorb\tzorb/V/ROOT/0 nil/N/dobj/1\t0"]
    )
    lines += lines[:10]
    feed = []
    for feed_id, text in enumerate(
        [generate_arc_line(rng.choice(["", "new"])) for _ in range(80)]
        + EDGE_CASE_LINES
    ):
        sent_at = generate_timestamp()
        delay = rng.choice(
            [None, timedelta(0), timedelta(hours=1), timedelta(hours=1, seconds=1)]
        )
        parsed_at = None if delay is None else sent_at - delay
        feed.append((feed_id, feed_id % 2 + 1, parsed_at, sent_at, text))

    gold_pairs = [(generate_word(), generate_skewed_word()) for _ in range(120)]
    gold_pairs += [
        (a, b) for a in EDGE_CASE_HEADS for b in [*EDGE_CASE_HEADS[:7], "zorb"]
    ]
    gold_pairs += (
        [(b, a) for a, b in gold_pairs[:15]] + gold_pairs[:15] + [("newzorb", "absent")]
    )
    gold_labels = ["True", "true", "True ", "yes"] + ["False"] * 8
    gold_lines = [
        f"{a}\t{b}\t{rng.choice(gold_labels)}" for a, b in gold_pairs
    ] + EDGE_CASE_GOLD_LINES

    def generate_vector_line(first: str, second: str, size: int = 24) -> str:
        values = [
            (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.2
                else f"{rng.uniform(-1, 1):.1f}"
            )
            for _ in range(size - 2)
        ]
        return f"<{first},{second}>\t[{', '.join([*values, '2.5', 'NaN'])}]"

    vectors = [generate_vector_line(a, b) for a, b in gold_pairs] + [
        generate_vector_line("no", "label")
    ]
    vectors += [
        None,
        "",
        " ",
        generate_vector_line("a", "b", 23),
        generate_vector_line("a", "b", 25),
        generate_vector_line("a", "b") + " ",
    ]
    vectors += [
        generate_vector_line("a", "b").replace("2.5", text)
        for text in ("2.", ".5", "+1", "nan", "1d")
    ]
    vectors += vectors[:5]

    requests = [
        (request_id, generate_timestamp(), generate_query_word(), generate_query_word())
        for request_id in range(60)
    ]
    predictions = [
        (
            prediction_id,
            rng.choice(["big", "big", "Big", "small"]),
            prediction_id % 10,
            generate_query_word(),
            generate_query_word(),
            rng.choice([True, False, False, None]),
            (
                rng.choice(EDGE_CASE_SCORES)
                if rng.random() < 0.3
                else rng.randrange(11) / 10
            ),
            generate_timestamp(),
        )
        for prediction_id in range(200)
    ]
    predictions += [
        (200, "unusable", 0, "a", "b", None, 0.9, START_TIME),
        (201, "one label", 0, "a", "b", False, 0.1, START_TIME),
    ]
    texts = [None, "", "two words", "The dog's DOGS\nran; the dog ran é1x.", "a a a a"]
    return {
        "arc_lines": [
            (3 * n, rng.choice([1, 2, 3, 9]), text) for n, text in enumerate(lines)
        ],
        "corpus_files": [
            (1, "c/one"),
            (2, "c/two [x]+y"),
            (3, "three"),
            (4, "c/empty"),
        ],
        "run_configs": [
            ("twice", "c/one,,c/one,c/two [x]+y,"),
            ("nothing", "c/empty"),
            ("stale", "three, c/one"),
            ("commas", ","),
            ("unset", None),
        ],
        "arc_feed": feed + feed[::5],
        "gold_lines": [(-5 * n, text) for n, text in enumerate(gold_lines)],
        "vector_lines": [
            (7 * n, "_SUCCESS" if n == 3 else f"part-{n % 3}", text)
            for n, text in enumerate(vectors)
        ],
        "pair_requests": requests + requests[::7],
        "prediction_log": predictions,
        "documents": [(n, text, "en") for n, text in enumerate(texts * 2)]
        + [(99, "a b c", "EN")],
    }
