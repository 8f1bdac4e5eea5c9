"""Ready-made plans over a :class:`loadbay.sources.dataset.Dataset`.

Each public function of the modules here takes a session and the dataset's folder, and returns a DataFrame. Plans that
change tables do so in a :class:`loadbay.plans.sandbox.Sandbox` and never alter the dataset. The folder ``sql`` states
the same results independently, in DuckDB's SQL.
"""
