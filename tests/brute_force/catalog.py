"""Map query names to their brute-force reference implementations, where available."""

from namesieve.plans.catalog import QUERIES
from tests.brute_force import customer_queries, list_queries, payment_queries

EXPECTED = {
    name: getattr(module, name)
    for module in (list_queries, customer_queries, payment_queries)
    for name in QUERIES
    if hasattr(module, name)
}
