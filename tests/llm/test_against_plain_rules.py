"""Source targets, personal data and known forms of secrets against plain, slow rules.

All texts, addresses, numbers and secrets here are made up for the tests.
"""

import random
import re

import pytest

from tidepool.llm import mixture, personal_data, secrets


def targets_by_resharing(sizes):
    """Share all words by weight; fix the sources above their limit and share the excess, until none is above."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[place % 3] for place, name in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [name for name in names if name not in fixed]
        shares = {name: left * weights[name] / sum(weights[other] for other in free) for name in free}
        above = [name for name in free if shares[name] > 3 * sizes[name]]
        if not above:
            return fixed | shares
        fixed |= {name: 3 * sizes[name] for name in above}


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: int(10 ** rng.uniform(0, 6)) for name in ["a", "B", "é", "", None, "z", "zz", "𝄞", "￮"][:9 - seed]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row.source: row.target for row in mixture.source_targets(rows).collect()}
    assert found == pytest.approx(targets_by_resharing(sizes))


def spans_by_scanning(text):
    """Read a text character by character for assignments, access keys and hexadecimal strings."""
    word = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"

    def run(at, signs):
        while at < len(text) and text[at] in signs:
            at += 1
        return at

    def assignment(at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(name)].translate(lower) == name:
                at += len(name)
                at = run(at + (text[at:at + 1] in ("'", '"')), " ")
                if text[at:at + 1] not in (":", "="):
                    return None
                at = run(at + 1, " ")
                at += text[at:at + 1] in ("'", '"')
                end = run(at, word)
                return (end, end - at >= 6) if end > at else None
        return None

    def access(at):
        end = run(at + 4, word[:26] + "0123456789")
        return (end, end - at >= 20) if text.startswith("AKIA", at) and end > at + 4 else None

    def hexadecimal(at):
        end = run(at, "0123456789abcdef")
        return (end, end - at >= 24) if end > at else None

    lower = {code: code + 32 for code in range(65, 91)}
    found = []
    for kind, match in (("assign", assignment), ("access", access), ("hex", hexadecimal)):
        at = 0
        while at < len(text):
            end, long_enough = match(at) or (at + 1, False)
            if long_enough:
                found.append((kind, at, end))
            at = end
    return sorted(found, key=lambda span: (span[1], ("assign", "access", "hex").index(span[0])))


def test_known_forms_equal_scanning():
    rng = random.Random(5)
    pieces = ["password", "PassWd", "secret", "ToKen", "api_key", "APIKEY", "toKen", "ſecret", '"', "'", " ", "  ", "\t", ":", "=", "==", "AKIA", "AKIAAKIA", "ABCD1234EFGH5678",
              "deadbeef", "0123456789abcdef", "x", "é", "😀", "-", ".", "\n", "a1b2c3", "12345", "F"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert secrets.secret_spans(text)[0] == spans_by_scanning(text), text


def doubled_sum_is_round(number):
    """The checksum of card numbers: every second digit from the right counts double, its digits added."""
    return sum(sum(map(int, str(int(digit) * (1 + place % 2)))) for place, digit in enumerate(reversed(number))) % 10 == 0


def personal_data_by_patterns(text):
    digits = lambda found: re.sub("[^0-9]", "", found)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda found: 13 <= len(digits(found)) <= 19 and doubled_sum_is_round(digits(found))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15)}
    return {kind: [match.span() for match in re.finditer(pattern, text) if sound(match[0])] for kind, (pattern, sound) in rules.items()}


def test_personal_data_equals_plain_patterns():
    rng = random.Random(6)
    pieces = ["a", "b.c", "@", "@", ".", ".", "-", "+", "+4", " ", "(", ")", "1", "25", "255", "256", "007", "1.2.3.4", "4111 1111 1111 1111", "4111111111111111",
              "5500-0000-0000-0004", "%", "_", "é", "٣", "😀", "\n", "555", "x@y.z"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 16)))
        assert personal_data.pattern_spans(text) == personal_data_by_patterns(text), text
