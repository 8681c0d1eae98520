"""A bounded dictionary of encoded words that a task fills as it meets them."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Dictionary:
    """Values of words, each computed once until ``most`` words are held."""

    def __init__(self, encode: Callable[[list], Iterable], most: int = 400_000):
        self.encode, self.most, self.known = encode, most, {}

    def learn(self, words: set) -> Callable:
        """Compute what is missing for ``words``; returns the lookup function for them."""
        if len(self.known) > self.most:
            self.known = {}
        new = [word for word in words if word not in self.known]
        if new:
            self.known.update(zip(new, self.encode(new)))
        return self.known.__getitem__
