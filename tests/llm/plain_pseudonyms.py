"""Pure-Python reference pseudonymizer that checks every substring for the most common PII formats."""

import datetime as dt
import hashlib
import ipaddress
import re
import string
from contextlib import suppress
from functools import cache


def pseudonymize(text: str, key: str) -> tuple[str, list[str]]:
    """Return the pseudonymized text with maximum PII coverage, and the PII types of the changed values."""

    @cache
    def solve_suffix(start: int) -> tuple[int, str, list[str]]:
        if start == len(text):
            return 0, "", []
        candidates = []
        for end in range(len(text), start, -1):
            value = text[start:end]
            if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
                continue
            if match := _pseudonymize_value(value, key):
                (pii_type, pseudonym), (score, suffix, pii_types) = match, solve_suffix(
                    end
                )
                score += 2 * len(value) + (pii_type != "card" or value[0] in "3456")
                candidates.append(
                    (
                        score,
                        pseudonym + suffix,
                        [pii_type] * (pseudonym != value) + pii_types,
                    )
                )
        score, suffix, pii_types = solve_suffix(start + 1)
        return max(
            [*candidates, (score, text[start] + suffix, pii_types)], key=lambda x: x[0]
        )

    return solve_suffix(0)[1:]


def _pseudonymize_value(value: str, key: str) -> tuple[str, str] | None:
    if re.fullmatch(
        r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}", value
    ) and _passes_luhn(value):
        payload = value[0] + _substitute_characters(value[1:-1], "card", key)
        return "card", next(
            payload + digit for digit in string.digits if _passes_luhn(payload + digit)
        )
    if re.fullmatch(r"\d{3}(?:-\d{3}-| \d{3}[ -])\d{4}", value):
        return "phone", _substitute_characters(value, "phone", key)
    if re.fullmatch(r"\w+@[\w.]+\.com", value):
        return "email", _substitute_characters(value[:-4], "email", key) + ".com"
    with suppress(ValueError):
        if re.fullmatch(r"\d{3}-\d\d-\d{4}", value):
            ranges = [
                [*range(1, 666), *range(667, 900)],
                range(1, 100),
                range(1, 10_000),
            ]
            permuted = _permute_symbols(
                map(int, value.split("-")), ranges, "social_security_number", key
            )
            return "social_security_number", "{:03}-{:02}-{:04}".format(*permuted)
        octets = list(ipaddress.IPv4Address(value).packed)
        ranges = [
            [n for n in range(256) if len(str(n)) == len(str(octet))]
            for octet in octets
        ]
        return "ip_address", ".".join(
            map(str, _permute_symbols(octets, ranges, "ip_address", key))
        )
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y"):
        with suppress(ValueError):
            date, epoch = dt.datetime.strptime(value, date_format), dt.datetime(
                1900, 1, 1
            )
            if date.strftime(date_format) == value:
                high, low = _permute_symbols(
                    divmod((date - epoch).days, 4297),
                    [range(17), range(4297)],
                    "date",
                    key,
                )
                return "date", (epoch + dt.timedelta(high * 4297 + low)).strftime(
                    date_format
                )
    return None


def _passes_luhn(number: str) -> bool:
    digits = re.findall(r"\d", number)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def _substitute_characters(text: str, pii_type: str, key: str) -> str:
    symbols = re.findall("[0-9a-z]", text)
    alphabets = [
        string.digits if symbol.isdigit() else string.ascii_lowercase
        for symbol in symbols
    ]
    replacements = iter(_permute_symbols(symbols, alphabets, pii_type, key))
    return re.sub("[0-9a-z]", lambda _: next(replacements), text)


def _permute_symbols(symbols, alphabets: list, pii_type: str, key: str) -> list:
    values = [alphabet.index(symbol) for symbol, alphabet in zip(symbols, alphabets)]
    for round_index in range(10):
        positions = range(round_index % 2, len(values), 2)
        masked = [
            f"{'null' if i in positions else value}/{len(alphabets[i])}"
            for i, value in enumerate(values)
        ]
        digest = _sha256_hex(
            _sha256_hex(key), pii_type, round_index, *masked, _sha256_hex(key)
        )
        for i in positions:
            values[i] = (values[i] + int(_sha256_hex(digest, i)[:12], 16)) % len(
                alphabets[i]
            )
    return [alphabet[value] for value, alphabet in zip(values, alphabets)]


def _sha256_hex(*parts) -> str:
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()
