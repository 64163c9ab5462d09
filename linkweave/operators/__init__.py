"""Link and graph operators, implemented as DataFrame-to-DataFrame functions.

Arguments documented as *stored* or *materialized* are scanned more than once, so pass a table on
disk or the result of :func:`linkweave.sources.scratch.stored` rather than an expensive plan.
Iterative operators run eagerly; the others only sample large inputs for hot keys and return a lazy
plan.
"""
