"""Keyed permutation of any finite domain (Black and Rogaway, "Ciphers with arbitrary finite
domains"), using a Feistel network with cycle walking and a bit width rounded up to an even number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import prod

_NUM_ROUNDS = 12


@dataclass(frozen=True)
class FeistelCipher:
    """Encrypts with ``key``, or decrypts if ``inverse`` is set. Each ``tweak`` selects a different permutation."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not 16 <= len(self.key) <= 64:
            raise ValueError("the key must have 16 to 64 bytes")

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, domain_size)``. Supports domain sizes up to 2**1024."""
        if not 0 <= value < domain_size:
            raise ValueError("the value lies outside the domain")
        half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        base_hasher = hashlib.blake2b(
            f"{tweak}\0{domain_size}\0".encode(), key=self.key
        )
        rounds = range(_NUM_ROUNDS)[:: -1 if self.inverse else 1]
        while True:
            halves = [value >> half_bits, value & mask]
            for round_index in rounds:
                round_hasher = base_hasher.copy()
                round_hasher.update(
                    f"{round_index}:{halves[1 - round_index % 2]}".encode()
                )
                halves[round_index % 2] ^= int.from_bytes(round_hasher.digest()) & mask
            value = halves[0] << half_bits | halves[1]
            if value < domain_size:
                return value

    def permute_choices(
        self, choices: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several fields as one mixed-radix integer, keeping each field within its own domain."""
        value = 0
        for choice, domain in zip(choices, domains, strict=True):
            value = value * len(domain) + domain.index(choice)
        value = self.permute(value, prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            value, index = divmod(value, len(domain))
            fields.append(domain[index])
        return fields[::-1]
