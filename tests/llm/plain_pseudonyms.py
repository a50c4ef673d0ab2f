"""Pure-Python reference pseudonymizer: a brute-force substring scan with the same Feistel networks."""

import re
from datetime import date, datetime, timedelta
from hashlib import sha256

from cohortkit.llm import pseudonyms
from cohortkit.llm.feistel import ALPHABETS, N_ROUNDS

EMAIL_PATTERN = re.compile(r"(?<![\w.%+-])[\w.%+-]+@([\w-]+\.)+[^\W\d]{2,}")
DATE_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"]


def digits(text):
    return re.sub(r"\D", "", text)


def replace_digits(text, new_digits):
    remaining = iter(new_digits)
    return re.sub(r"\d", lambda _: next(remaining), text)


def luhn_sum(number):
    reversed_digits = [int(digit) for digit in reversed(number)]
    return sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * n, 10)) for n in reversed_digits[1::2]
    )


def iban_remainder(iban):
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


class ReferencePseudonymizer:
    def __init__(self, key):
        self.key = sha256(key.encode()).hexdigest()

    def rewrite(self, text):
        output = ""
        while (pos := len(output)) < len(text):
            ends = range(min(pos + 50, len(text)), pos, -1)
            ends = [
                end
                for end in ends
                if re.compile(pseudonyms.RIGHT_BOUNDARY).match(text, end)
            ]
            handlers = (
                self.iban,
                self.card,
                self.ssn,
                self.date,
                self.ip_address,
                self.phone,
            )
            replacements = filter(
                None, (handler(text[pos:end]) for end in ends for handler in handlers)
            )
            output += (
                re.compile(pseudonyms.LEFT_BOUNDARY).match(text, pos)
                and next(replacements, "")
                or text[pos]
            )
        return EMAIL_PATTERN.sub(lambda match: self.email(match[0]), output)

    def draw(self, *inputs):
        return int(
            sha256("|".join([self.key, *map(str, inputs)]).encode()).hexdigest()[:15],
            16,
        )

    def pair(self, halves, sizes, tweak):
        halves = list(halves)
        for n in range(N_ROUNDS):
            halves[n % 2] = (
                halves[n % 2] + self.draw(tweak, n, halves[1 - n % 2])
            ) % sizes[n % 2]
        return halves

    def number(self, value, high_size, low_size, tweak):
        high, low = self.pair(divmod(value, low_size), (high_size, low_size), tweak)
        return high * low_size + low

    def figures(self, text, tweak):
        halves = text[: len(text) // 2], text[len(text) // 2 :]
        permuted = self.pair(
            map(int, halves), [10 ** len(x) for x in halves], f"{tweak}:{len(text)}"
        )
        return "".join(str(new).zfill(len(old)) for new, old in zip(permuted, halves))

    def email(self, value):
        chars = list(value[: value.rindex(".") + 1])
        for n in range(N_ROUNDS):
            seed = sha256("".join(chars[1 - n % 2 :: 2]).lower().encode()).hexdigest()
            for pos in range(n % 2, len(chars), 2):
                for first, last in [
                    map(ord, x) for x in ALPHABETS if x[0] <= chars[pos] <= x[1]
                ]:
                    shifted = ord(chars[pos]) - first + self.draw("email", n, seed, pos)
                    chars[pos] = chr(first + shifted % (last - first + 1))
        return "".join(chars) + value[len(chars) :]

    def iban(self, value):
        if re.fullmatch(pseudonyms.IBAN_PATTERN, value) and iban_remainder(value) == 1:
            account = self.figures(digits(value)[2:], "iban")
            candidates = (
                replace_digits(value, f"{check:02}{account}") for check in range(2, 99)
            )
            return next(
                candidate for candidate in candidates if iban_remainder(candidate) == 1
            )

    def card(self, value):
        if (
            re.fullmatch(pseudonyms.CARD_PATTERN, value)
            and luhn_sum(number := digits(value)) % 10 == 0
        ):
            network = number[: 1 + number.startswith("2")]
            payload = network + self.figures(
                number[len(network) : -1], f"card{network}"
            )
            return replace_digits(value, f"{payload}{-luhn_sum(payload + '0') % 10}")

    def ssn(self, value):
        areas = [area for area in range(1, 900) if area != 666]
        if re.fullmatch(r"\d{3}([ -])\d\d\1\d{4}", value):
            area, group, serial = map(int, re.split("[ -]", value))
            if area in areas and group and serial:
                rank = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
                prefix_rank, serial = divmod(
                    self.number(rank, 898 * 99, 9999, "ssn"), 9999
                )
                area, group = divmod(prefix_rank, 99)
                return replace_digits(
                    value, f"{areas[area]:03}{group + 1:02}{serial + 1:04}"
                )

    def date(self, value):
        for date_format in DATE_FORMATS if re.fullmatch(r"[\d./-]{10}", value) else ():
            try:
                day = datetime.strptime(value, date_format).date()
            except ValueError:
                continue
            while 1900 <= day.year <= 2099:
                rank = self.number((day - date(1900, 1, 1)).days, 17, 4297, "date")
                day = date(1900, 1, 1) + timedelta(rank)
                if date_format != "%d/%m/%Y" or day.day > 12:
                    return day.strftime(date_format)

    def ip_address(self, value):
        octets = value.split(".")
        if len(octets) == 4 and all(
            x.isdigit() and str(int(x) % 256) == x for x in octets
        ):
            a, b, c, d = domains = [
                [n for n in range(256) if len(str(n)) == len(x)] for x in octets
            ]
            w, x, y, z = (
                domain.index(int(octet)) for domain, octet in zip(domains, octets)
            )
            sizes = (len(a) * len(b), len(c) * len(d))
            tweak = re.sub(r"\d", "9", value)
            high, low = self.pair((w * len(b) + x, y * len(d) + z), sizes, tweak)
            ranks = *divmod(high, len(b)), *divmod(low, len(d))
            return ".".join(str(domain[rank]) for domain, rank in zip(domains, ranks))

    def phone(self, value):
        if re.fullmatch(pseudonyms.PHONE_PATTERN, value):
            number = digits(value)
            if re.match(r"\+[2-9]", value):
                return replace_digits(
                    value, number[:2] + self.figures(number[2:], number[:2])
                )
            parts = {200: int(number[-10:-7]), 2_000_000: int(number[-7:])}
            domains = [
                range(n, 5 * n) if part >= n else range(n) for n, part in parts.items()
            ]
            ranks = map(range.index, domains, parts.values())
            permuted = self.pair(ranks, list(map(len, domains)), "phone")
            area, line = (domain[rank] for domain, rank in zip(domains, permuted))
            return replace_digits(value, f"{number[:-10]}{area:03}{line:07}")
