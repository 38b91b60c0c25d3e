"""Column expressions: geometry, labels and scoring, all JVM-side."""
