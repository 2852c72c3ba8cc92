"""Surrogates by format. All people, numbers and secrets are made up for these tests."""

from __future__ import annotations

import random
import re
import string

import pytest

from feedlake.llm.private_data import GIVEN_NAMES, _iban_check, find_values, surrogate

KEY = b"key"


def replaced(text: str) -> str:
    for start, end, kind in reversed(find_values(text)):
        text = text[:start] + surrogate(kind, text[start:end], KEY) + text[end:]
    return text


@pytest.mark.parametrize("size", [20, 63, 64, 65, 300, 20_000])
def test_long_secrets_change_all_over(size):
    rng = random.Random(size)
    token = "1" + "".join(rng.choices(string.ascii_letters + string.digits, k=size - 1))
    made = replaced(f"token: {token}")[7:]
    assert len(made) == size
    assert all(char.isdigit() == new.isdigit() and char.isupper() == new.isupper() for char, new in zip(token, made))
    for at in range(0, size - 19, 20):
        assert sum(a == b for a, b in zip(token[at: at + 20], made[at: at + 20])) < 9
    # A change at either end changes the whole surrogate.
    for other in ("2" + token[1:], token[:-1] + ("b" if token[-1] == "a" else "a")):
        changed = replaced(f"token: {other}")[7:]
        assert sum(a == b for a, b in zip(made, changed)) < max(9, 0.3 * size)


def test_spellings_of_a_phone_number_share_a_surrogate():
    made = {re.sub(r"\D", "", replaced(text)) for text in ("+14155550123", "+1 415 555 0123", "+1 (415) 555-0123")}
    assert len(made) == 1 and made.pop().startswith("1")
    assert surrogate("phone", "+442079460123", KEY).startswith("+44")
    assert surrogate("phone", "+353 20 9460123", KEY).startswith("+353 ")


def test_accounts_keep_country_and_check_digits():
    value = "DE89 3704 0044 0532 0130 00"
    made = replaced(f"Pay to {value} now")[7:-4]
    plain = made.replace(" ", "")
    assert made != value and re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", made)
    assert plain[2:4] == _iban_check("DE", plain[4:])
    assert surrogate("iban", value.replace(" ", ""), KEY) == plain
    french = surrogate("iban", "FR1420041010050500013M02606", KEY)
    assert re.fullmatch(r"FR\d{19}[A-Z]\d{5}", french) and french[2:4] == _iban_check("FR", french[4:])


@pytest.mark.parametrize("value", ["MARY SMITH", "2001:db8::8a2e:370:7334", "fe80:0:0:0:1:2:3:4", "::1"])
def test_more_formats_are_found(value):
    text = f"see {value}, then"
    assert [text[start:end] for start, end, _ in find_values(text)] == [value]
    assert value not in replaced(text)


def test_bearer_tokens_and_plain_text():
    assert "abc.def-123456789" not in replaced("Authorization: Bearer abc.def-123456789")
    for text in ("at 12:30:45 or 1:2", "std::vector<int>", "a bearer of the news", "PLEASE NOTE", "ratio 3::4x"):
        assert find_values(text) == []


def test_distinct_values_keep_distinct_surrogates():
    names = list(dict.fromkeys(" ".join(GIVEN_NAMES).split()))
    made = {name: surrogate("name", name, KEY) for name in names}
    assert len(set(made.values())) == len(names) and all(name != new for name, new in made.items())
    assert surrogate("name", names[0].upper(), KEY) == made[names[0]].upper()
    # One known pair doesn't tell the others: their places in the list don't move alike.
    line = GIVEN_NAMES[0].split()
    steps = {(line.index(made[name]) - at) % len(line) for at, name in enumerate(line) if made[name] in line}
    assert len(steps) > 2
    for kind, values in {"iban": [f"DE{check:02d}{number:018d}" for check in range(97) for number in range(20)],
                         "secret": [f"{number:08x}" for number in range(2000)],
                         "ip": [f"::{number:x}" for number in range(1, 2000)],
                         "phone": [f"+1{number:010d}" for number in range(2000)]}.items():
        assert len({surrogate(kind, value, KEY) for value in values}) == len(values)
