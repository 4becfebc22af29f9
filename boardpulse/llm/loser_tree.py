"""K-way merge using a loser tree (Knuth, volume 3, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


def merge(runs: Sequence[Iterable[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs into one sorted stream, holding one item per run in memory.

    Each internal node stores the run that lost the comparison there, so the winner's next item is
    only compared along its path to the root: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def compare_runs(left: int, right: int) -> tuple[int, int]:
        """Return the ``(winner, loser)`` run indices. An exhausted run always loses."""
        if heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        ):
            return left, right
        return right, left

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            winner, losers[node] = compare_runs(winner, losers[node])
            node //= 2
