"""Every job runs on the odd-rows tables (nulls, repeated lines and keys) and
returns its documented columns and types."""

from __future__ import annotations

import pytest

from tests.registry import job

SCHEMAS = {
    "preprocess_corpus": "row_no:bigint count:int hate_speech:int offensive_language:int neither:int class:int tweet:string "
                         "clean_text:string tokens:array<string> filtered_tokens:array<string> label:int",
    "build_training_sets": "split:string row_no:bigint label:int class_weight:double idx:int value:double",
    "build_training_sets_fit_on_train": "split:string row_no:bigint label:int class_weight:double idx:int value:double",
    "train_logistic_model": "idx:int term:string coefficient:double",
    "train_naive_bayes_model": "label:int idx:int term:string log_prior:double log_likelihood:double",
    "evaluate_models": "model:string accuracy:double precision:double recall:double f1:double auc:double",
    "compare_models": "model:string accuracy:double precision:double recall:double f1:double auc:double",
    "classify_new_posts": "post_id:bigint text:string prediction:int label_name:string confidence:double",
    "stream_classify_posts": "post_id:bigint account_id:bigint posted_at:timestamp received_at:timestamp score:double prediction:int",
    "stream_dedupe_posts": "post_id:bigint account_id:bigint posted_at:timestamp received_at:timestamp lang:string "
                           "reply_to:bigint text:string",
    "stream_hourly_flag_rate": "window_start:timestamp n_posts:bigint n_flagged:bigint flag_rate:double",
    "stream_late_post_counts": "day:date n_posts:bigint n_late:bigint max_lag_seconds:double",
    "stream_account_flag_totals": "account_id:bigint n_posts:bigint n_flagged:bigint first_posted_at:timestamp "
                                  "last_posted_at:timestamp",
    "stream_hot_account_alerts": "account_id:bigint window_start:timestamp n_flagged:bigint n_posts:bigint",
    "stream_approx_distinct_accounts": "day:date approx_accounts:double",
    "quarantine_bad_rows": "row_no:bigint reason:string",
    "dedupe_corpus_rows": "row_no:bigint count:int hate_speech:int offensive_language:int neither:int class:int tweet:string",
    "binarize_label": "row_no:bigint class:int label:int",
    "clean_text": "row_no:bigint clean_text:string",
    "clean_text_profile": "row_no:bigint profile_text:string",
    "tokenize_text": "row_no:bigint tokens:array<string>",
    "remove_stop_words": "row_no:bigint filtered_tokens:array<string>",
    "drop_empty_text": "row_no:bigint clean_text:string",
    "char_length": "row_no:bigint n_chars:int",
    "word_count": "row_no:bigint n_words:int",
    "table_profile": "position:int column:string dtype:string n_non_null:bigint n_rows:bigint n_columns:int",
    "missing_counts": "column:string n_missing:bigint",
    "class_distribution": "class:int class_name:string label:int n:bigint share:double",
    "filter_class": "row_no:bigint tweet:string",
    "numeric_summary": "measure:string n:bigint mean:double std:double min:double q25:double q50:double q75:double max:double",
    "char_length_histogram": "bin:int lo:double hi:double n:bigint",
    "word_count_histogram": "bin:int lo:double hi:double n:bigint",
    "char_length_density": "point:int x:double density:double scaled:double",
    "term_frequencies": "term:string n:bigint",
    "top_terms": "rank:int term:string n:bigint",
    "preview_rows": "row_no:bigint tweet:string clean_text:string filtered_tokens:array<string> label:int",
    "class_collocations": "label:int w1:string w2:string n:bigint score:double",
    "class_top_terms": "label:int term:string n:bigint weight:double",
    "duplicate_texts": "clean_text:string n_rows:bigint n_labels:bigint first_row_no:bigint",
    "approx_top_terms": "rank:int term:string approx_n:bigint",
    "approx_length_quantiles": "p:double value:int",
    "approx_distinct_texts": "label:int approx_distinct:double",
    "fit_vocabulary": "idx:int term:string tf:bigint df:bigint",
    "count_vectorize": "row_no:bigint idx:int n:bigint",
    "fit_idf": "idx:int term:string df:bigint idf:double",
    "tfidf_features": "row_no:bigint idx:int value:double",
    "class_weights": "row_no:bigint label:int class_weight:double",
    "stratified_sample": "row_no:bigint label:int",
    "bernoulli_sample": "row_no:bigint label:int",
    "holdout_except": "row_no:bigint clean_text:string label:int",
    "split_summary": "split:string label:int n:bigint split_total:bigint",
    "score_logistic": "row_no:bigint margin:double probability:double prediction:int",
    "naive_bayes_summary": "label:int log_prior:double n_classes:int n_features:int model_type:string",
    "score_naive_bayes": "row_no:bigint raw_0:double raw_1:double probability:double prediction:int",
    "positive_probability": "row_no:bigint label:int score:double",
    "label_predictions": "row_no:bigint prediction:int label_name:string confidence:double",
    "model_round_trip": "row_no:bigint probability:double prediction:int",
    "nb_indicative_terms": "rank:int term:string log_ratio:double",
    "score_test_set": "model:string row_no:bigint label:int score:double prediction:int",
    "score_training_preview": "row_no:bigint label:int probability:double prediction:int",
    "confusion_matrix": "actual:int predicted:int n:bigint",
    "binary_metrics": "accuracy:double precision:double recall:double f1:double",
    "classification_report": "row:string precision:double recall:double f1:double support:bigint",
    "roc_curve": "threshold:double fpr:double tpr:double",
    "roc_auc": "auc:double",
    "approx_roc_auc": "approx_auc:double",
    "best_model": "model:string f1:double",
    "toxic_detection_metrics": "accuracy:double precision:double recall:double f1:double n_test:bigint",
    "top_flagged_accounts": "rank:int account_id:bigint n_posts:bigint n_flagged:bigint flag_share:double",
    "oov_rate_by_day": "day:date n_posts:bigint n_words:bigint n_oov:bigint oov_rate:double n_zero_vector:bigint",
    "score_distribution_by_day": "day:date bin:int n:bigint share:double",
    "flag_rate_by_lang": "lang:string n_posts:bigint n_flagged:bigint flag_rate:double",
    "flagged_reply_rate": "parent_flagged:int n_replies:bigint n_flagged_replies:bigint rate:double",
    "annotator_agreement": "class:int n:bigint agreement:double n_vote_gap:bigint n_not_majority:bigint",
    "lr_indicative_terms": "rank:int term:string coefficient:double",
    "stream_verdict_drift": "day:date n_posts:bigint flag_rate:double mean_score:double",
    "stream_reply_delay": "post_id:bigint account_id:bigint reply_to:bigint delay_seconds:double",
    "account_sessions": "account_id:bigint session_start:timestamp session_end:timestamp n_posts:bigint n_flagged:bigint",
    "stream_account_strikes": "account_id:bigint post_id:bigint suspended_at:timestamp",
    "calibrated_scores": "post_id:bigint score:double probability:double",
    "metric_intervals": "model:string f1:double lower:double upper:double wins:double",
    "suspect_labels": "row_no:bigint label:int margin:double tweet:string",
    "annotation_queue": "rank:int post_id:bigint text:string margin:double",
    "coordinated_accounts": "account_id:bigint group_id:bigint n_shared:bigint",
    "account_influence": "account_id:bigint influence:double n_flagged:bigint",
    "flag_rate_cube": "day:date lang:string n_posts:bigint n_flagged:bigint flag_rate:double totalled:string",
    "corpus_topics": "topic:int rank:int term:string weight:double",
    "classify_conversation_turns": "conv_id:bigint turn:bigint role:string text:string score:double prediction:int",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema_on_odd_rows(spark, odd, name):
    df = job(name)(spark, odd)
    got = " ".join(f"{n}:{t}" for n, t in df.dtypes)
    assert got == SCHEMAS[name]
    df.count()
