"""Reference Porter stemmer, following the 1980 paper and its amendments, used to validate the Spark expression."""

IRREGULAR = (
    "sky>sky skies>sky dying>die lying>lie tying>tie inning>inning innings>inning outing>outing outings>outing "
    "canning>canning cannings>canning news>news howe>howe proceed>proceed exceed>exceed succeed>succeed"
)
IRREGULAR_STEMS = dict(entry.split(">") for entry in IRREGULAR.split())
STEP_2 = (
    "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous ization>ize "
    "ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble fulli>ful logi>log"
)
STEP_3 = "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"
STEP_4 = "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"


def shape(word):
    """Return the word's consonant/vowel pattern, with "v" for each vowel and "c" for each consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def measure(stem):
    return shape(stem).count("vc")


def ends_with_short_syllable(stem):
    return shape(stem) == "vc" or (
        shape(stem).endswith("cvc") and stem[-1] not in "wxy"
    )


def apply_suffix_rules(word, rules, condition):
    matching_rules = [
        rule.split(">") for rule in rules.split() if word.endswith(rule.split(">")[0])
    ]
    if not matching_rules:
        return word
    suffix, replacement = max(matching_rules, key=lambda rule: len(rule[0]))
    return (
        word[: -len(suffix)] + replacement
        if condition(word[: -len(suffix)], suffix)
        else word
    )


def step_1b(word):
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) else word
    stem = apply_suffix_rules(word, "ed> ing>", lambda stem, _: "v" in shape(stem))
    if stem == word:
        return word
    if stem[-2:] == stem[-1] * 2 and shape(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return (
        stem + "e"
        if stem.endswith(("at", "bl", "iz"))
        or (measure(stem) == 1 and ends_with_short_syllable(stem))
        else stem
    )


def step_2(word):
    result = apply_suffix_rules(
        word, STEP_2, lambda stem, suffix: measure(stem + "l" * (suffix == "logi")) > 0
    )
    return step_2(result) if word.endswith("alli") and result != word else result


def reference_stem(word):
    if word in IRREGULAR_STEMS or len(word) <= 2:
        return IRREGULAR_STEMS.get(word, word)
    word = step_1b(
        apply_suffix_rules(
            word,
            f"sses>ss ies>{'ie' if len(word) == 4 else 'i'} ss>ss s>",
            lambda *_: True,
        )
    )
    word = step_2(
        apply_suffix_rules(
            word, "y>i", lambda stem, _: len(stem) > 1 and shape(stem).endswith("c")
        )
    )
    word = apply_suffix_rules(word, STEP_3, lambda stem, _: measure(stem) > 0)
    word = apply_suffix_rules(
        word,
        STEP_4,
        lambda stem, suffix: measure(stem) > 1
        and (suffix != "ion" or stem[-1] in "st"),
    )
    word = apply_suffix_rules(
        word,
        "e>",
        lambda stem, _: measure(stem) > 1
        or (measure(stem) == 1 and not ends_with_short_syllable(stem)),
    )
    return apply_suffix_rules(word, "ll>l", lambda stem, _: measure(stem + "l") > 1)
