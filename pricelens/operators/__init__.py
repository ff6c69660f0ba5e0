"""DataFrame-to-DataFrame operators: ingest, model, marts, scorecard, checks, insights."""
