"""Queries for feature extraction and feature coverage."""

from pyspark.sql import DataFrame, SparkSession

from postloom.concurrency import run_concurrently
from postloom.models.cross_validation import MIN_DOC_FREQS
from postloom.operators import corpus, features, vocabulary
from postloom.operators.cleaning import TextCleaner
from postloom.plans.classification import prepare_labelled_documents
from postloom.plans.document_frequency import DocumentFrequencies
from postloom.plans.topic_modelling import prepare_post_documents
from postloom.sources.dataset import Dataset
from postloom.sources.scratch import materialize, create_scratch_folder
from postloom.sources.tables import write_table


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's label index for each class."""
    return features.label_index(Dataset(spark, data_dir).labelled_texts)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash buckets and their counts for each labelled text."""
    documents_df = _load_labelled_documents(Dataset(spark, data_dir))
    return features.with_hashed_counts(documents_df).select(
        "tag_id", "buckets", "counts"
    )


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each term in the labelled texts."""
    return features.compute_term_idf(_load_labelled_documents(Dataset(spark, data_dir)))


def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each labelled text."""
    documents_df = materialize(_load_labelled_documents(Dataset(spark, data_dir)))
    term_counts_df = features.count_terms(documents_df, "tag_id")
    return features.apply_term_idf(
        term_counts_df, features.compute_term_idf(documents_df)
    )


def post_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed post features using saved IDF weights fitted on the labelled texts."""
    data = Dataset(spark, data_dir)
    cleaner = TextCleaner(data)
    idf_df = features.compute_bucket_idf(
        prepare_labelled_documents(data.labelled_texts, cleaner)
    )
    saved_idf_df = write_table(idf_df, create_scratch_folder(spark) / "bucket_weights")
    return features.apply_bucket_idf(
        features.count_buckets(cleaner.clean(data.posts), "id"), saved_idf_df
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each category's vocabulary, indexed by term frequency in its posts."""
    data = Dataset(spark, data_dir)
    return vocabulary.build_vocabulary(
        prepare_post_documents(data.posts, TextCleaner(data))
    )


def post_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each post's term count vector over its category's vocabulary."""
    data = Dataset(spark, data_dir)
    documents_df = materialize(prepare_post_documents(data.posts, TextCleaner(data)))
    return vocabulary.build_count_vectors(
        documents_df, vocabulary.build_vocabulary(documents_df)
    )


def min_doc_freq_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature coverage per tuning threshold, without the cost of running the sweep."""
    documents_df = _load_labelled_documents(Dataset(spark, data_dir))
    return features.compute_threshold_coverage(documents_df, "tag_id", MIN_DOC_FREQS)


def unknown_term_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of post terms that the classifier has no weight for, per category."""
    data = Dataset(spark, data_dir)
    cleaner = TextCleaner(data)
    doc_freq_df = features.compute_term_doc_freq(
        prepare_labelled_documents(data.labelled_texts, cleaner)
    )
    return features.compute_unknown_term_rates(
        prepare_post_documents(data.posts, cleaner), doc_freq_df
    )


def update_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved document frequencies before and after merging the pending CSV files."""
    data = Dataset(spark, data_dir)
    cleaner = TextCleaner(data)
    doc_freq_store = DocumentFrequencies(
        create_scratch_folder(spark) / "document_frequencies"
    )
    _, lines_df = run_concurrently(
        lambda: doc_freq_store.start_from(
            prepare_labelled_documents(data.labelled_texts, cleaner)
        ),
        lambda: corpus.parse_lines(data.corpus_lines, "line_no"),
    )
    doc_freq_store.add_files(
        corpus.good_records(lines_df).filter("category IS NOT NULL"), cleaner
    )
    return doc_freq_store.weights()


def _load_labelled_documents(data: Dataset) -> DataFrame:
    return prepare_labelled_documents(data.labelled_texts, TextCleaner(data))
