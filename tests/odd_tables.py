"""A small dataset of edge-case rows. All of the data, including the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import cycle

TEXTS = [
    None,
    "",
    "  \n",
    "@#$ ★★",
    "Great <b>TV</b>! See http://shop.example/a now, or www.example.org. good<br>bad <a\nhref='x'>link</a> 1 < 2",
    "Dr. Lee paid $3.50 e.g. at St. Louis... Really?!” She said (yes.) Then “no.” OK. Weighs 3 lbs. each. 5oz. Done",
    "The product is great. THE QUALITY IS VERY BAD! I received the item ? The great is product. it has a fast delivery",
    "I cannot recommend it, gonna return it.wanna cannot2 good.but xr200 1,000 19.99 a..b end,5",
    "Arrived in 3 days, not 100 days or 2 years. Jan 5, 2020 and March 2021; call 555-0142; ３ weeks; 12 HOURS _2020",
    "USA, Indiana and New \t York; éus, 𝐀us, us_ and UNITED\nSTATES. "
    "zorvamart sent us two dollars on may 12 , 2021 days",
    "New York Times Square sells Acme Works Acme boxes for $ 5 days. Lake New York Fair. "
    "Acme's X-1 in the Isle of the Blue Fog",
    "The knives and shelves have feet. Batteries, glasses, boxes, qualities and men. The axes were broken, ran better.",
    "We really love the very sturdy steel door frame and my two old lamps. It can work. "
    "The work is quite good and cheap.",
    "Café crème Größe Хороший товар. 包装很好。 Don’t 👍🏽 well-made",
    "S" + "o" * 20_000 + " good" + "!" * 3_000,
    "fast delivery, great value. " * 300,
    "great value great value great value poor quality",
    "Bad quality, broken product. Poor quality!",
    "product quality excellent, would recommend",
    "superb goods, first grade",
    *["Fast delivery, great value."] * 12,
    "fast delivery great value",
    "great value, fast delivery",
    "ok",
]
RATINGS = [
    "5",
    "1",
    None,
    "4.0",
    " 4",
    "five",
    "2.5",
    "NaN",
    "4d",
    "",
    "-1",
    "1e1",
    "2 ",
    "4\n",
    ".5",
    "3",
]
START = datetime(2024, 1, 30, 23, 59, 59)


def _generate_reviews():
    product_ids = cycle([7, 7, None, 7, 8, 7, 9])
    categories = cycle(["toys", None, "Toys", "toys", ""])
    for index, (text, rating, product_id, category) in enumerate(
        zip(TEXTS, cycle(RATINGS), product_ids, categories)
    ):
        posted_at = None if index % 9 == 5 else START + timedelta(days=index)
        yield index**3 - 30, product_id, category, rating, text, posted_at, START + timedelta(
            days=60
        ), index, None


def _make_feed():
    """Build a change feed with inserts, updates, deletes, stale and tied versions, null keys and duplicate messages."""
    rng, messages = random.Random(5), []
    review_ids = [
        None,
        900_001,
        900_001,
        900_001,
        900_002,
        *[index**3 - 30 for index in range(4, 22, 2)],
    ]
    for index, text in enumerate([*TEXTS, "xx yy zz", *TEXTS[:14]]):
        review_id = rng.choice(review_ids) if index % 3 else 800_000 + index
        posted_at = rng.choice(
            [None, START, START + timedelta(seconds=1), START + timedelta(days=5)]
        )
        crawled_at = START + timedelta(days=rng.choice([59, 60, 61, 61, 62]))
        category = rng.choice(["toys", None]) if text != "xx yy zz" else "unheard"
        messages.append(
            (
                index,
                review_id,
                7,
                category,
                rng.choice(RATINGS),
                text,
                posted_at,
                crawled_at,
            )
        )
    messages += messages[::4]
    rng.shuffle(messages)
    return messages


EXPORTS = {
    1: [
        "id\tbody\tstars",
        "1\tok\t5",
        "2\tshort",
        "3\tlong\t4\textra",
        "3\tlong\t4\t",
        "",
        '4\t"a ""q""\tb\nc"\t1',
        "5\tNA\t3",
        '6\t""\t"null"',
        '7\t5" screen \\ "fits"\t 2 ',
        '8\t"\n\n"\t1.5',
        "1\tok\t5",
        "\t\t",
    ],
    2: [
        "",
        "review_id\treview_text\tflag\tflag",
        "0012\ttext\tTRUE\t1234567890123456789",
        " \tmore\t false\t1",
    ],
    3: ['"remarks"\tsku'],
    4: ["Review_Score\tbody", '"5"\t"ends with a return\r"'],
    5: ["", ""],
}


def _make_embeddings():
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(60)]
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan, 1.0, 1.0, 1.0],
        [math.inf, 1.0, 1.0, 1.0],
    ]
    duplicates = [[1.0, 2.0, 3.0, 4.0]] * 30 + [[2.0, 4.0, 6.0, 8.0]] * 2
    mismatched_dims = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [5.0]]
    vectors += invalid + duplicates + mismatched_dims
    rng.shuffle(vectors)
    return list(enumerate(vectors, start=-5))


def _flatten_word_lists(word_lists):
    return [(word, key) for key, words in word_lists.items() for word in words.split()]


_SENSES = {
    ("n", 1): "quality grade caliber a_grade level tier rank standing",
    ("n", 2): "product goods",
    ("n", 3): "knife ax axis axe",
    ("n", 4): "shelf box door frame",
    ("n", 5): "foot man men",
    ("n", 6): "battery glass glasses lamp",
    ("n", 99): "delivery",
    ("v", 7): "break run love work",
    ("a", 8): "excellent superb good broken",
    ("r", 9): "really well",
}
_TAGS = {
    "DT": "the a",
    "PRP": "I it we she",
    "PRP$": "my",
    "MD": "can would",
    "CD": "two",
    "RB": "very really quite",
    "JJ": "great bad good cheap old sturdy fast poor",
    "VBZ": "is has",
    "VBP": "love work work",
    "VB": "work recommend",
    "NN": "work love steel product",
    "NNP": "New",
    "NNPS": "Times",
}

EDGE_CASE_TABLES = {
    "product_reviews": list(_generate_reviews()),
    "review_feed": _make_feed(),
    "export_lines": [
        (file_id, line_no, raw_line)
        for file_id, lines in EXPORTS.items()
        for line_no, raw_line in enumerate(lines)
    ][::-1],
    "tagged_sentences": [],
    "prompts": list(
        enumerate(
            [
                None,
                [],
                [None],
                ["fast", None],
                ["Fast"],
                ["fast "],
                ["the"],
                [""],
                ["<UNK>"],
                ["</s>"],
                ["<s>", "<s>"],
            ]
            + [
                ["value"],
                ["quality", "fast"],
                ["would", "recommend"],
                ["poor", "quality", "broken"],
                ["fast delivery"],
            ]
            + [["fast", "delivery"]] * 8
        )
    ),
    "embeddings": _make_embeddings(),
    "stopwords": _flatten_word_lists(
        {
            "token": "the the a and is i it in not or don't",
            "vector": "the and is very would first",
        }
    ),
    "lemma_exceptions": [
        ("feet", "n", "foot"),
        ("feet", "n", "foot"),
        ("knives", "n", "knife"),
        ("axes", "n", "axis"),
        ("axes", "n", "axe"),
        ("lamps", "n", "unlisted"),
        ("broken", "v", "break"),
        ("ran", "v", "run"),
        ("better", "r", "well"),
        ("better", "a", "good"),
    ],
    "senses": [
        (lemma, pos, 1, synset) for lemma, (pos, synset) in _flatten_word_lists(_SENSES)
    ]
    + [("frame", "n", 2, 1)],
    "synsets": [
        (n, f"concept.{n}", f"meaning {n}", [None, [], ["one", "two", "three"]][n % 3])
        for n in range(1, 30)
    ],
    "hypernyms": [(n, n + 1) for n in range(10, 45)]
    + [
        (45, 40),
        (3, 3),
        (1, 10),
        (1, 10),
        (2, 4),
        (4, 2),
        (6, 15),
        (6, 77),
        (6, 12),
        (6, 11),
        (6, 13),
        (6, 0),
    ],
    "tag_lexicon": [(word, tag, 2) for word, tag in _flatten_word_lists(_TAGS)],
    "gazetteer": [
        ("New York", "GPE"),
        (" new  YORK ", "ORG"),
        ("York Times Square", "WORK_OF_ART"),
        ("Times Square", "GPE"),
        ("Lake New", "GPE"),
        ("York Fair", "ORG"),
        ("Acme", "ORG"),
        ("Acme", ""),
        ("Acme Works", "ORG"),
        ("Works Acme", "PERSON"),
        ("X-1", "PRODUCT"),
        ("St. Louis", "GPE"),
        ("Isle of the Blue Fog", "GPE"),
        ("two", "BAND"),
        ("3 days", "PRODUCT"),
        ("Lee", None),
        (None, "ORG"),
        ("", "ORG"),
    ],
}
