"""Jobs that prepare the monthly tag review: candidate spellings, proposed tags and review worksheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tapledger.codes import ITEM_KEY
from tapledger.operators import checks, dictionary, review, spellings, tag_model
from tapledger.operators.scaling import materialize
from tapledger.plans import upstream
from tapledger.plans.run import Job, Run


def _summarise_spellings(run: Run) -> DataFrame:
    return dictionary.tag_candidates(
        upstream.base_lines(run), upstream.get_previous_dictionary(run), run.month
    )


@Job
def prepare_candidates(run: Run) -> DataFrame:
    """Summarise the month's spellings for tagging, and export the reviewed tags as training data."""
    candidates_df, _ = run.together(
        lambda: run.publish("tag_candidates", lambda: _summarise_spellings(run)),
        lambda: run.deliver(
            "reviewed_dictionary",
            dictionary.reviewed(upstream.get_previous_dictionary(run)),
        ),
    )
    run.together(
        lambda: run.deliver("tag_candidates", candidates_df),
        lambda: run.deliver(
            "candidate_counts", dictionary.candidate_counts(candidates_df)
        ),
    )
    return candidates_df


@Job
def propose_tags(run: Run) -> DataFrame:
    """Propose a tag for every unreviewed spelling of the month."""
    unreviewed_df = dictionary.unreviewed(
        run.publish("tag_candidates", lambda: _summarise_spellings(run))
    )
    proposals_df = run.publish(
        "tag_proposals",
        lambda: tag_model.predict_tags(
            unreviewed_df, tag_model.train(upstream.get_previous_dictionary(run))
        ),
        check=lambda df: checks.require_one_row_per_key(df, unreviewed_df, ITEM_KEY),
    )
    run.deliver("tag_proposals", proposals_df, ["confidence", *ITEM_KEY])
    return proposals_df


def _assemble_review_sheet(run: Run) -> DataFrame:
    proposals_df = run.read_or(
        "tag_proposals",
        lambda _: dictionary.extract_sheet_tags(run.tables["tag_reviews"]),
    )
    return review.review_sheet(
        upstream.base_lines(run), upstream.get_previous_dictionary(run), proposals_df
    )


@Job
def prepare_review_sheet(run: Run) -> DataFrame:
    """Publish each spelling's confirmed or proposed tag with supporting evidence, and export untagged spellings."""

    def validate_sheet(df: DataFrame) -> None:
        checks.require_no_violations(
            df, df.filter(col("clean_nm") == ""), "a spelling has an empty name"
        )
        checks.require_unique(df, ITEM_KEY)

    sheet_df = run.publish(
        "review_sheet", lambda: _assemble_review_sheet(run), check=validate_sheet
    )
    run.deliver(
        "spellings_without_proposal",
        sheet_df.filter(col("item").isNull()).select(*ITEM_KEY, "amt"),
    )
    return sheet_df


@Job
def prioritise_review(run: Run) -> DataFrame:
    """Export the manual review worksheet, listing each unconfirmed spelling with its review reason."""
    sheet_df = run.read_or(
        "review_sheet", lambda _: materialize(_assemble_review_sheet(run))
    )
    priorities_df = run.publish(
        "review_priorities",
        lambda: review.assign_review_priority(
            sheet_df, run.tables["item_master"], run.settings
        ),
        check=lambda df: checks.require_one_row_per_key(
            df, review.filter_unconfirmed_rows(sheet_df), ITEM_KEY
        ),
    )
    categories_df = review.categorize_by_keyword(
        priorities_df, upstream.control_lists(run)
    )
    worksheet_df = sheet_df.join(priorities_df.drop("item"), ITEM_KEY).join(
        categories_df, ITEM_KEY
    )
    run.together(
        lambda: run.deliver("review_worksheet", worksheet_df, ["item", *ITEM_KEY]),
        lambda: run.deliver(
            "review_counts", review.review_counts(sheet_df, priorities_df)
        ),
    )
    return priorities_df


@Job
def prepare_review_aids(run: Run) -> DataFrame:
    """Export supporting review reports: fuzzy matches for new spellings, likely tag errors and barcode conflicts."""
    base_df = upstream.base_lines(run)
    dictionary_df = upstream.get_previous_dictionary(run)
    new_keys_df = dictionary.find_new_keys(base_df, dictionary_df)
    similar_df, suspect_tags_df, clusters_df = run.together(
        lambda: run.publish(
            "similar_spellings",
            lambda: spellings.similar_spellings(new_keys_df, dictionary_df),
        ),
        lambda: run.publish(
            "tag_doubts",
            lambda: tag_model.score_tag_errors(
                dictionary_df, tag_model.train(dictionary_df)
            ),
        ),
        lambda: run.publish(
            "barcode_clusters", lambda: review.barcode_clusters(base_df, dictionary_df)
        ),
    )
    run.deliver("review_aids/similar_spellings", similar_df, ITEM_KEY)
    run.deliver(
        "review_aids/doubtful_tags", suspect_tags_df, [desc("doubt"), *ITEM_KEY]
    )
    conflicts_df = clusters_df.filter(col("tag_cnt") > 1)
    run.deliver(
        "review_aids/barcode_conflicts", conflicts_df, ["root_nm", "root_sz", *ITEM_KEY]
    )
    return similar_df
