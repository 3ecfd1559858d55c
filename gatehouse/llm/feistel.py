"""Keyed permutations of any integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
from collections.abc import Callable, Sequence

ROUNDS = 10
BLOCK_SYMBOLS = 512


class FeistelPermutation:
    """A keyed permutation for each domain size and ``tweak``. Set ``reverse`` to get the inverse for the same key."""

    def __init__(self, key: bytes, reverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self.key = hashlib.sha256(key).digest()
        self.step = -1 if reverse else 1

    def of_number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map a value in ``range(domain_size)`` to its successor in a keyed ordering, which avoids fixed points."""
        keyed_hash = hashlib.shake_256(self.key + f"{tweak}/{domain_size:x}/".encode())
        rank = _cycle_walk(keyed_hash, value, domain_size, range(ROUNDS))
        return _cycle_walk(
            keyed_hash,
            (rank + self.step) % domain_size,
            domain_size,
            range(ROUNDS)[::-1],
        )

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Encrypt a sequence of symbols, preserving the alphabet at each position.

        Longer sequences are processed block by block to keep the cost linear. Each block's tweak is chained from the
        previous ciphertext block.
        """
        output, block_tweak = [], tweak
        for start in range(0, len(alphabets), BLOCK_SYMBOLS):
            block = slice(start, start + BLOCK_SYMBOLS)
            output += self._of_block(symbols[block], alphabets[block], block_tweak)
            block_tweak = (
                f"{tweak} {start} {list((output if self.step > 0 else symbols)[block])}"
            )
        return output

    def _of_block(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        value, domain_size = 0, 1
        for symbol, alphabet in zip(symbols, alphabets):
            value = value + domain_size * alphabet.index(symbol)
            domain_size = domain_size * len(alphabet)
        value = self.of_number(value, domain_size, tweak)
        output = []
        for alphabet in alphabets:
            value, index = divmod(value, len(alphabet))
            output.append(alphabet[index])
        return output

    def of_text(
        self,
        text: str,
        alphabets: Sequence[str],
        tweak: str,
        is_valid: Callable[[str], object] = bool,
    ) -> str:
        """Encrypt characters found in ``alphabets`` and leave the rest unchanged. Valid input gives valid output."""
        char_alphabets = [
            next((alphabet for alphabet in alphabets if char in alphabet), char)
            for char in text
        ]
        while not is_valid(
            text := "".join(self.of_symbols(text, char_alphabets, tweak))
        ):
            pass
        return text


def _cycle_walk(
    keyed_hash: "hashlib._Hash", value: int, domain_size: int, rounds: range
) -> int:
    """Apply the Feistel network until the output is within the domain. Reversing ``rounds`` gives the inverse."""
    half_bits = max(((domain_size - 1).bit_length() + 1) // 2, 1)
    half_bytes = (half_bits + 7) // 8
    while True:
        halves = list(divmod(value, 1 << half_bits))
        for round_index in rounds:
            round_hash = keyed_hash.copy()
            round_hash.update(
                bytes([round_index])
                + halves[1 - round_index % 2].to_bytes(half_bytes, "big")
            )
            halves[round_index % 2] ^= int.from_bytes(
                round_hash.digest(half_bytes), "big"
            ) % (1 << half_bits)
        value = halves[0] << half_bits | halves[1]
        if value < domain_size:
            return value
