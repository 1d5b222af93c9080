"""Run queries concurrently, since a single query on small tables leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def run_selected_in_parallel(request, run_query):
    """Return completed ``run_query(name)`` futures by ``name`` for the module's selected tests."""
    tests = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}
