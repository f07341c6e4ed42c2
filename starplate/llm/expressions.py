"""Help for writing SQL expressions over arrays."""


def let(body: str, **values: str) -> str:
    """The expression ``body``, in which each name stands for a value that is computed once. Values see earlier ones.

    A plain column would not do: Catalyst may inline it into a lambda, which then recomputes it for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
