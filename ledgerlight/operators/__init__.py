"""DataFrame operators: marts, reports, label maintenance, sequences, graphs, models."""
