"""Keyed one-to-one replacement of strings by strings of the same format."""

from __future__ import annotations

import hmac

# Characters are replaced inside their own alphabet; all others stay.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "àáâãäåèéêëìíîïòóôõöùúûü", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
             "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "çñßýÿæøþðœšžćčđłńśźżřťďňğşąęěůőűāēīū", "ÇÑÝÆØÞÐŒŠŽĆČĐŁŃŚŹŻŘŤĎŇĞŞĄĘĚŮŐŰĀĒĪŪ", "ёьъіїєґў", "ЁЬЪІЇЄҐЎ",
             *("".join(letter for letter in map(chr, range(first, last)) if letter.isalpha()) for first, last in (
                 (0x391, 0x3AA), (0x3AC, 0x3CF), (0x5D0, 0x5EB), (0x620, 0x64B), (0x904, 0x93A), (0xE01, 0xE31),
                 (0x3041, 0x3097), (0x30A1, 0x30FB), (0x4E00, 0xA000), (0xAC00, 0xD7A4))))
PLACE = {character: (alphabet, at) for alphabet in ALPHABETS for at, character in enumerate(alphabet)}
ROUNDS = 6


class KeyedPermutation:
    """Permutations of 0 .. size - 1 that move every number, one per key, label and size.

    A number is encrypted by a Feistel network (walking on while the
    result is too large), increased by one, and decrypted.  Without the
    key the outcome looks random; two numbers never share an outcome.
    """

    def __init__(self, key: bytes):
        self.key = key

    def _half(self, label: str, turn: int, value: int, bits: int) -> int:
        digest = hmac.digest(self.key, f"{label}:{turn}:{bits}:{value:x}".encode(), "sha512")
        while len(digest) * 8 < bits:
            digest += hmac.digest(self.key, digest, "sha512")
        return int.from_bytes(digest, "big") & ((1 << bits) - 1)

    def _walk(self, label: str, value: int, size: int, turns: range) -> int:
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            left, right = value >> bits, value & ((1 << bits) - 1)
            for turn in turns:
                if turns.step > 0:
                    left, right = right, left ^ self._half(label, turn, right, bits)
                else:
                    left, right = right ^ self._half(label, turn, left, bits), left
            value = left << bits | right
            if value < size:
                return value

    def move(self, label: str, value: int, size: int) -> int:
        if size < 2:
            return value
        hidden = self._walk(label, value, size, range(ROUNDS))
        return self._walk(label, (hidden + 1) % size, size, range(ROUNDS - 1, -1, -1))

    def move_text(self, label: str, text: str) -> str:
        """Replace letters by letters of the same script, case and kind (vowel or not), and digits by digits."""
        places = [PLACE.get(character) for character in text]
        value, size = 0, 1
        for place in filter(None, places):
            value, size = value * len(place[0]) + place[1], size * len(place[0])
        shape = "".join(str(ALPHABETS.index(place[0])) if place else character for place, character in zip(places, text))
        value = self.move(f"{label}:{shape}", value, size)
        moved = list(text)
        for at in range(len(text) - 1, -1, -1):
            if places[at]:
                value, digit = divmod(value, len(places[at][0]))
                moved[at] = places[at][0][digit]
        return "".join(moved)
