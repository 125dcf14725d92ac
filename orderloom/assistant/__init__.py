"""The text-to-SQL assistant as batch jobs over tables of questions: catalog, retrieval, screening and answers."""
