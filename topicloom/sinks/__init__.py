"""Writers of the model folder, vocabulary, topic reports and the run record."""
