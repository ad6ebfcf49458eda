"""Report plans composed from the operators: one lazy DataFrame each."""
