"""Predefined queries over a dataset directory. Each is a function of ``(spark, data_dir)``.

Queries that write data run their job in a :class:`~courtledger.plans.sandbox.Sandbox`, so the
dataset is never modified. Where a query's result can be expressed exactly in SQL, a ``.sql`` file
of the same name beside it provides the reference query, and the tests compare the two results.
"""
