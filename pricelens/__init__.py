"""pricelens: Spark jobs for hospital price-transparency files.

Hospitals publish their charges as machine-readable files, either "tall" CSV
with a metadata preamble or nested JSON.  The jobs here turn those files into
one staged charge table, score each publisher's completeness, build a star
schema with three marts (cash price comparison, price variation, cash versus
negotiated rates), run data checks, and produce the data sets a comparison
site serves.  Every job is a function from DataFrames (or table paths) to a
DataFrame, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
