"""Helpers for order-dependent array operations that standard window functions cannot express."""

MIN_STRIDE = 8


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def scan(items: str, initial: str, step: str) -> str:
    """Compute a prefix scan: ``initial``, followed by the accumulated state after each item.

    ``step`` is an expression over ``state`` and ``item``. Appending to an array copies it, so the input is split
    into short chunks: one fold computes each chunk's starting state, then a fold per chunk computes the rest.
    This takes n ** (4 / 3) copies instead of n ** 2.
    """
    chunk = "slice(scanned, stride * stride_size + 1, stride_size)"
    start_states = f"""aggregate(
        sequence(0, int(size(scanned) / stride_size)), array({initial}),
        (starts, stride) -> IF((stride + 1) * stride_size >= size(scanned), starts,
            concat(starts, array(aggregate({chunk}, element_at(starts, -1), (state, item) -> {step})))))"""
    chunk_states = f"""slice(aggregate(
        {chunk}, array(stride_start),
        (states, item) -> concat(states, transform(array(element_at(states, -1)), state -> {step}))), 2, stride_size)"""
    states = f"concat(array({initial}), flatten(transform({start_states}, (stride_start, stride) -> {chunk_states})))"
    return let(
        "scanned",
        items,
        let("stride_size", f"greatest(int(cbrt(size(scanned))), {MIN_STRIDE})", states),
    )


def resolve_chains(links: str) -> str:
    """Sum the weights from each entry to the end of its chain in an array of ``struct<next, weight>``.

    ``next`` is the index of another entry, or null at the end of a chain. Uses pointer jumping,
    so each pass doubles the distance covered.
    """
    jump = """IF(link.next IS NULL, link,
                 named_struct('next', chains[link.next].next,
                              'weight', try_add(link.weight, chains[link.next].weight)))"""
    passes = "sequence(0, int(log2(greatest(size(array_compact(linked.next)), 1))))"
    resolved = f"aggregate({passes}, linked, (chains, pass) -> transform(chains, link -> {jump}))"
    return let("linked", links, f"{resolved}.weight")
