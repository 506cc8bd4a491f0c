"""DataFrame-to-DataFrame graph operators.

* ``edges``: type filters, distinct pairs, re-keying on one entity, verbs, endpoint checks.
* ``nodes``: one row per id (last or first row), kind sets, names, node-table checks.
* ``degrees``: distinct-neighbour degrees, histograms, one-scan association counts, top k.
* ``paths``: repurposing pattern, typed path matching, signature reversal, treatment support.
* ``profiles``: disease profiles, folding new edges in, printable and JSON forms.
* ``graph``: verb-typed relationships among existing nodes.
* ``merge``: node and edge changes applied in arrival order.
* ``approx``: sketched distinct counts and quantiles.
* ``hubs``: joins that spread hub keys over several tasks.
"""
