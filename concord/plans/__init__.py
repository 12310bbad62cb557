"""Jobs over a folder of tables: each reads the named tables, composes operators
and returns a DataFrame. Jobs that store tables write under the shared folder."""
