"""Column expressions: pure, JVM-side building blocks used inside the operators."""
