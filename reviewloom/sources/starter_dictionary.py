"""A minimal dictionary of common review words, written for this library as a placeholder for a full dictionary."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple


class Concept(NamedTuple):
    """A synset: ``name`` is "lemma.pos.number", ``lemmas`` is space-separated, and ``broader`` names its hypernym."""

    name: str
    lemmas: str
    definition: str
    broader: str | None = None
    examples: tuple[str, ...] = ()


# A lemma's senses are ranked in the order they are listed here.
CONCEPTS = (
    Concept("thing.n.01", "thing object", "anything that can be seen or touched"),
    Concept(
        "product.n.01",
        "product item article",
        "something made to be sold",
        "thing.n.01",
        ("a new product",),
    ),
    Concept(
        "part.n.01",
        "part piece component",
        "one of the things that make up a whole",
        "thing.n.01",
    ),
    Concept(
        "battery.n.01",
        "battery",
        "a part that stores electric power",
        "part.n.01",
        ("the battery lasts a day",),
    ),
    Concept(
        "container.n.01", "container", "a thing that holds other things", "thing.n.01"
    ),
    Concept(
        "box.n.01",
        "box carton",
        "a container with flat sides",
        "container.n.01",
        ("the box was dented",),
    ),
    Concept(
        "attribute.n.01",
        "attribute property",
        "a respect in which things can be described",
    ),
    Concept(
        "quality.n.01",
        "quality grade",
        "how good or bad something is",
        "attribute.n.01",
        ("poor quality",),
    ),
    Concept(
        "color.n.01",
        "color colour shade",
        "the hue that something appears to have",
        "attribute.n.01",
    ),
    Concept(
        "size.n.01",
        "size",
        "how large something is",
        "attribute.n.01",
        ("the wrong size",),
    ),
    Concept(
        "value.n.01",
        "value worth",
        "how much use something is for its cost",
        "attribute.n.01",
    ),
    Concept(
        "price.n.01",
        "price cost",
        "the money asked for something",
        "attribute.n.01",
        ("a fair price",),
    ),
    Concept("service.n.01", "service", "work that is done for a customer"),
    Concept(
        "delivery.n.01",
        "delivery shipping",
        "the bringing of goods to a buyer",
        "service.n.01",
    ),
    Concept("message.n.01", "message", "something that one person tells another"),
    Concept(
        "order.n.01", "order purchase", "a request to be sent goods", "message.n.01"
    ),
    Concept("review.n.01", "review", "a written opinion of something", "message.n.01"),
    Concept("store.n.01", "store shop", "a business that sells goods"),
    Concept("period.n.01", "period", "a length of time"),
    Concept("hour.n.01", "hour", "sixty minutes", "period.n.01"),
    Concept("day.n.01", "day", "twenty-four hours", "period.n.01"),
    Concept("week.n.01", "week", "seven days", "period.n.01"),
    Concept("month.n.01", "month", "a twelfth of a year", "period.n.01"),
    Concept("year.n.01", "year", "twelve months", "period.n.01"),
    Concept("buy.v.01", "buy purchase order", "to get in exchange for money"),
    Concept(
        "recommend.v.01", "recommend suggest", "to say that something is worth choosing"
    ),
    Concept(
        "work.v.01",
        "work function",
        "to do what it is meant to do",
        examples=("it works well",),
    ),
    Concept("good.a.01", "good fine", "as one would wish"),
    Concept(
        "excellent.a.01",
        "excellent great superb",
        "very good indeed",
        examples=("an excellent choice",),
    ),
    Concept("bad.a.01", "bad poor", "below what is acceptable"),
    Concept(
        "broken.a.01",
        "broken damaged faulty",
        "no longer whole or working",
        examples=("it arrived broken",),
    ),
    Concept("fast.a.01", "fast quick", "taking little time"),
    Concept("cheap.a.01", "cheap inexpensive", "low in price"),
    Concept(
        "choice.a.01",
        "choice quality",
        "of a high standard",
        examples=("quality leather",),
    ),
)

# These lemmas belong to no concept. They are listed only so that their irregular plurals can be lemmatized.
IRREGULAR_PLURALS = {
    "children": "child",
    "feet": "foot",
    "knives": "knife",
    "mice": "mouse",
    "teeth": "tooth",
}
_NO_CONCEPT = -1


def build_dictionary_rows() -> dict[str, list[tuple]]:
    """Build the rows of the ``lemma_exceptions``, ``senses``, ``synsets`` and ``hypernyms`` tables."""
    ids = {concept.name: synset_id for synset_id, concept in enumerate(CONCEPTS)}
    senses = [(lemma, "n", 1, _NO_CONCEPT) for lemma in IRREGULAR_PLURALS.values()]
    sense_counts = Counter()
    for concept in CONCEPTS:
        for lemma in concept.lemmas.split():
            lemma_pos = lemma, concept.name.split(".")[1]
            sense_counts[lemma_pos] += 1
            senses.append((*lemma_pos, sense_counts[lemma_pos], ids[concept.name]))
    return {
        "lemma_exceptions": [
            (form, "n", lemma) for form, lemma in IRREGULAR_PLURALS.items()
        ],
        "senses": senses,
        "synsets": [
            (ids[name], name, definition, list(examples))
            for name, _, definition, _, examples in CONCEPTS
        ],
        "hypernyms": [
            (ids[concept.name], ids[concept.broader])
            for concept in CONCEPTS
            if concept.broader
        ],
    }
