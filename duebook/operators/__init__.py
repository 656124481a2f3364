"""DataFrame transformations that implement the logic of every query.

The ageing report is built in this order:

1. `snapshots`, `register` and `payments` each reduce one source to the data the report needs.
2. `contract_months` joins them into one record per contract and month.
3. `base_table` applies the `monthly_rules` to those records.
4. `grace` credits grace-window payments and adds the final status and ownership.

The other modules build on that report, on the `arrears` buckets or on `instalments`. Most
operators are lazy. A few trigger Spark jobs when called, either to materialise a result that is
reused or to detect skewed keys that need splitting.
"""
