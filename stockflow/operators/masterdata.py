"""Validated changes to batches, stock records, deliveries, suppliers and staff.

Each function takes de-duplicated requests (one row per ``seq``) and the
current table(s) and returns the new state plus ``rejects(seq, reason)``.
Requests apply in ``seq`` order. Where an outcome depends on an earlier
request of the same call (a second delete of the same row, a name claimed
earlier), the dependency is settled with a grouped ``min(seq)`` per key rather
than a per-key window, so a key named by a large share of requests still
costs one partially aggregated row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.keys import assign_keys
from stockflow.functions.stages import Materialize, lazy
from stockflow.functions.validation import blank_to_null, email_ok, phone_ok, user_name_ok

ACCEPTED = "accepted"
REJECTED = "rejected"


def _status(reason: F.Column) -> F.Column:
    return F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def _first_per_key(rows: DataFrame, key: str | F.Column, ok: F.Column) -> DataFrame:
    """Mark ``_first`` on the lowest-seq row among ``ok`` rows sharing ``key``."""
    keyed = rows.withColumn("_k", key if isinstance(key, F.Column) else F.col(key))
    firsts = (keyed.filter(ok).groupBy("_k").agg(F.min("seq").alias("_first_seq")))
    return (keyed.join(firsts, "_k", "left")
            .withColumn("_first", F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False)))
            .drop("_k", "_first_seq"))


@dataclass
class Change:
    table: DataFrame      # the new table (or the requested view of it)
    rejects: DataFrame    # (seq, reason)


# --- batches ----------------------------------------------------------------------------

def apply_batch_status_changes(requests: DataFrame, batches: DataFrame) -> Change:
    """Mark batches Expired (no guard) or Depleted (only when nothing remains)."""
    known = batches.select(F.col("batch_id").alias("target_id"), "remaining_quantity",
                           F.lit(True).alias("_known"))
    checked = (requests.select("seq", "kind", "target_id").join(known, "target_id", "left")
               .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown batch"))
                           .when((F.col("kind") == "batch_deplete")
                                 & (F.col("remaining_quantity") != 0), F.lit("stock remains"))))
    last = (checked.filter(F.col("reason").isNull()).groupBy("target_id")
            .agg(F.max(F.struct("seq", "kind")).alias("_last")))
    new_status = F.when(F.col("_last.kind") == "batch_expire", F.lit("Expired")).otherwise(F.lit("Depleted"))
    table = (batches.join(last.withColumnRenamed("target_id", "batch_id"), "batch_id", "left")
             .withColumn("changed", F.col("_last").isNotNull())
             .withColumn("status", F.when(F.col("changed"), new_status).otherwise(F.col("status")))
             .select(*batches.columns, "changed"))
    return Change(table, checked.filter(F.col("reason").isNotNull()).select("seq", "reason"))


# --- record deletes ---------------------------------------------------------------------

@dataclass
class DeleteResult:
    results: DataFrame     # seq, kind, target_id, status, reason
    inventory: DataFrame   # inventory without deleted rows
    ledger: DataFrame      # ledger without deleted rows


def apply_record_deletes(requests: DataFrame, inventory: DataFrame, ledger: DataFrame) -> DeleteResult:
    """Delete inventory rows and ledger entries; a repeated delete is 'not found'."""
    req = requests.select("seq", "kind", "target_id")
    inv_ids = inventory.select(F.col("inventory_id").alias("target_id"), F.lit(True).alias("_inv"))
    led_ids = ledger.select(F.col("transaction_id").alias("target_id"), F.lit(True).alias("_led"))
    is_inv = F.col("kind") == "inventory_delete"
    checked = (req.join(inv_ids.join(req.select("target_id").distinct(), "target_id", "left_semi"),
                        "target_id", "left")
               .join(led_ids.join(req.select("target_id").distinct(), "target_id", "left_semi"),
                     "target_id", "left"))
    exists = F.when(is_inv, F.col("_inv").isNotNull()).otherwise(F.col("_led").isNotNull())
    pre = (F.when(is_inv & (F.col("target_id").isNull() | (F.col("target_id") <= 0)), F.lit("bad id"))
           .when(F.col("target_id").isNull() | ~exists, F.lit("not found")))
    checked = _first_per_key(checked.withColumn("_pre", pre),
                             F.struct(F.col("kind"), F.col("target_id")), F.col("_pre").isNull())
    reason = F.coalesce(F.col("_pre"), F.when(~F.col("_first"), F.lit("not found")))
    results = checked.select("seq", "kind", "target_id", _status(reason).alias("status"),
                             reason.alias("reason"))
    gone = results.filter(F.col("status") == ACCEPTED)
    inv_out = inventory.join(gone.filter(F.col("kind") == "inventory_delete")
                             .select(F.col("target_id").alias("inventory_id")), "inventory_id", "left_anti")
    led_out = ledger.join(gone.filter(F.col("kind") == "ledger_delete")
                          .select(F.col("target_id").alias("transaction_id")), "transaction_id", "left_anti")
    return DeleteResult(results, inv_out, led_out)


# --- deliveries -------------------------------------------------------------------------

def deliveries_of(invoices: DataFrame) -> DataFrame:
    """The delivery records carried by invoices, one row per delivery."""
    return invoices.filter(F.col("delivery").isNotNull()).select(
        "delivery.delivery_id", "invoice_id", "delivery.status", "delivery.assigned_to_user_id",
        "delivery.created_at", "delivery.updated_at", "delivery.estimated_delivery_date",
        "delivery.actual_delivery_date")


def apply_delivery_updates(requests: DataFrame, invoices: DataFrame) -> Change:
    """Any non-null status is accepted; the highest accepted seq per delivery wins."""
    deliveries = deliveries_of(invoices)
    known = deliveries.select(F.col("delivery_id").alias("target_id"), F.lit(True).alias("_known"))
    checked = (requests.select("seq", "ts", "target_id", "status").join(known, "target_id", "left")
               .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown delivery"))
                           .when(F.col("status").isNull(), F.lit("no status"))))
    last = (checked.filter(F.col("reason").isNull()).groupBy("target_id")
            .agg(F.max(F.struct("seq", "status", "ts")).alias("_last"))
            .withColumnRenamed("target_id", "delivery_id"))
    table = (deliveries.join(last, "delivery_id", "left")
             .select("delivery_id", "invoice_id",
                     F.coalesce("_last.status", "status").alias("status"),
                     F.when(F.col("_last").isNotNull(), F.col("_last.ts"))
                     .otherwise(F.col("updated_at")).alias("updated_at"),
                     "actual_delivery_date"))
    return Change(table, checked.filter(F.col("reason").isNotNull()).select("seq", "reason"))


# --- suppliers --------------------------------------------------------------------------

def apply_supplier_changes(requests: DataFrame, suppliers: DataFrame, invoices: DataFrame) -> Change:
    """Contact edits (last wins, no validation) and deletes of suppliers without purchases."""
    req = requests.select("seq", "kind", "target_id", "person")
    targets = req.select(F.col("target_id").alias("supplier_id")).distinct()
    purchasing = (invoices.filter(F.col("invoice_type") == "Purchase").select("supplier_id")
                  .join(targets, "supplier_id", "left_semi").distinct()
                  .withColumn("_has_purchases", F.lit(True)))
    known = (suppliers.select("supplier_id").join(purchasing, "supplier_id", "left")
             .withColumn("_known", F.lit(True)).withColumnRenamed("supplier_id", "target_id"))
    checked = req.join(known, "target_id", "left")
    deletable = (F.col("kind") == "supplier_delete") & F.col("_known").isNotNull() \
        & F.col("_has_purchases").isNull()
    first_delete = (checked.filter(deletable).groupBy("target_id")
                    .agg(F.min("seq").alias("_deleted_at")))
    checked = checked.join(first_delete, "target_id", "left")
    reason = (F.when(F.col("_known").isNull() | (F.col("seq") > F.col("_deleted_at")),
                     F.lit("unknown supplier"))
              .when((F.col("kind") == "supplier_delete") & F.col("_has_purchases"),
                    F.lit("has purchases")))
    checked = checked.withColumn("reason", reason)
    ok = checked.filter(F.col("reason").isNull())
    last_edit = (ok.filter(F.col("kind") == "supplier_update").groupBy("target_id")
                 .agg(F.max(F.struct("seq", "person")).alias("_e"))
                 .withColumnRenamed("target_id", "supplier_id"))
    deleted = first_delete.select(F.col("target_id").alias("supplier_id"))
    edited = F.col("_e").isNotNull()
    table = (suppliers.join(deleted, "supplier_id", "left_anti").join(last_edit, "supplier_id", "left")
             .select("supplier_id",
                     *[F.when(edited, F.col(f"_e.person.{src}")).otherwise(F.col(dst)).alias(dst)
                       for src, dst in (("full_name", "supplier_name"), ("email", "supplier_email"),
                                        ("phone_number", "supplier_phone"),
                                        ("address", "supplier_address"), ("ssn", "ssn"))]))
    return Change(table, checked.filter(F.col("reason").isNotNull()).select("seq", "reason"))


# --- staff ------------------------------------------------------------------------------

def toggle_staff(requests: DataFrame, staff: DataFrame) -> Change:
    """Flip is_active once per accepted request (Admin or Manager actors only)."""
    known = staff.select(F.col("user_id").alias("target_id"), F.lit(True).alias("_known"))
    checked = (requests.select("seq", "target_id", "actor_role").join(known, "target_id", "left")
               .withColumn("reason", F.when(~F.coalesce(F.col("actor_role").isin("Admin", "Manager"),
                                                        F.lit(False)), F.lit("not allowed"))
                           .when(F.col("_known").isNull(), F.lit("unknown user"))))
    flips = (checked.filter(F.col("reason").isNull()).groupBy("target_id")
             .agg(F.count(F.lit(1)).alias("flips")).withColumnRenamed("target_id", "user_id"))
    n = F.coalesce(F.col("flips"), F.lit(0)).cast("long")
    table = (staff.join(flips, "user_id", "left")
             .withColumn("is_active", F.when(n % 2 == 1, ~F.col("is_active")).otherwise(F.col("is_active")))
             .withColumn("flips", n))
    return Change(table, checked.filter(F.col("reason").isNotNull()).select("seq", "reason"))


#: Later than any request.
NEVER = 2 ** 62


def users_with_history(user_ids: DataFrame, invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Those of ``user_ids`` (column user_id) named by an invoice or a ledger row."""
    by_invoice = invoices.select("user_id").join(user_ids, "user_id", "left_semi")
    by_ledger = (ledger.select(F.col("created_by_id").alias("user_id"))
                 .join(user_ids, "user_id", "left_semi"))
    return by_invoice.unionByName(by_ledger).distinct()


@dataclass
class StaffDeletes:
    results: DataFrame   # seq, target_id, status, reason
    staff: DataFrame     # staff without deleted users (and so their employee records)


def delete_staff(requests: DataFrame, staff: DataFrame, invoices: DataFrame,
                 ledger: DataFrame, history: DataFrame | None = None) -> StaffDeletes:
    """Delete users without invoices or ledger rows, on requests by Admins only.

    Where the history changes while requests apply, ``history`` says when each user has one:
    user_id, until_seq and from_seq, for requests before the one or after the other.
    """
    req = requests.select("seq", "target_id", "actor_role")
    targets = req.select(F.col("target_id").alias("user_id")).filter(F.col("user_id").isNotNull()).distinct()
    if history is None:
        history = (users_with_history(targets, invoices, ledger)
                   .select("user_id", F.lit(NEVER).alias("until_seq"), F.lit(NEVER).alias("from_seq")))
    history = history.withColumnRenamed("user_id", "target_id")
    known = staff.select(F.col("user_id").alias("target_id"), F.lit(True).alias("_known"))
    checked = req.join(known, "target_id", "left").join(history, "target_id", "left")
    admin = F.coalesce(F.col("actor_role") == "Admin", F.lit(False))
    has_history = F.coalesce((F.col("seq") < F.col("until_seq")) | (F.col("seq") > F.col("from_seq")), F.lit(False))
    deletable = admin & F.col("_known").isNotNull() & ~has_history
    first = checked.filter(deletable).groupBy("target_id").agg(F.min("seq").alias("_first_seq"))
    checked = checked.join(first, "target_id", "left")
    reason = (F.when(~admin, F.lit("not allowed"))
              .when(F.col("_known").isNull() | (F.col("seq") > F.col("_first_seq")), F.lit("unknown user"))
              .when(has_history, F.lit("has history")))
    results = checked.select("seq", "target_id", _status(reason).alias("status"), reason.alias("reason"))
    gone = results.filter(F.col("status") == ACCEPTED).select(F.col("target_id").alias("user_id"))
    return StaffDeletes(results, staff.join(gone, "user_id", "left_anti"))


@dataclass
class StaffCreates:
    results: DataFrame    # one row per request
    users: DataFrame      # new staff rows (with their employee struct)
    rejects: DataFrame


CREATE_COLUMNS = ["seq", "status", "reason", "user_id", "user_name", "user_role", "store_id",
                  "has_employee", "hire_date"]


def create_staff(requests: DataFrame, staff: DataFrame, stores: DataFrame,
                 materialize: Materialize = lazy, deleted: DataFrame | None = None) -> StaffCreates:
    """Validate new accounts; the lowest seq claims a user name (ignoring case).

    ``deleted`` (user_id, deleted_at) names users that requests of the same call delete: their
    names are free from then on.
    """
    a = "account"
    req = requests.select(
        "seq", "ts", "actor_role", F.col("store_id").alias("actor_store_id"),
        *[blank_to_null(F.col(f"{a}.{c}")).alias(c) for c in
          ("user_name", "user_role", "user_email", "user_phone", "ssn", "employment_type", "shift",
           "position")],
        F.col(f"{a}.store_id").alias("store_id"), F.col(f"{a}.hire_date").alias("hire_date"),
        F.col(f"{a}.can_process_returns").alias("can_process_returns"))
    known_store = stores.select("store_id", F.lit(True).alias("_store"))
    holders = staff.select("user_id", F.lower("user_name").alias("_name"))
    until = F.lit(NEVER)
    if deleted is not None:
        holders, until = holders.join(deleted, "user_id", "left"), F.coalesce("deleted_at", until)
    taken = holders.groupBy("_name").agg(F.max(until).alias("_taken_until"))
    checked = (req.join(known_store, "store_id", "left")
               .withColumn("_name", F.lower("user_name"))
               .join(taken, "_name", "left"))
    pre = (F.when(~user_name_ok(F.col("user_name")), F.lit("bad user name"))
           .when(F.col("user_role").isNull(), F.lit("no role"))
           .when((F.col("user_role") != "Admin") & F.col("_store").isNull(), F.lit("bad store"))
           .when(~email_ok(F.col("user_email")) | ~phone_ok(F.col("user_phone")), F.lit("bad contact"))
           .when((F.col("actor_role") == "Manager")
                 & ~F.col("store_id").eqNullSafe(F.col("actor_store_id")), F.lit("other store"))
           .when(F.col("seq") < F.col("_taken_until"), F.lit("name taken")))
    checked = _first_per_key(checked.withColumn("_pre", pre), "_name", F.col("_pre").isNull())
    reason = F.coalesce(F.col("_pre"), F.when(~F.col("_first"), F.lit("name taken")))
    checked = materialize(checked.withColumn("reason", reason))
    ok = F.col("reason").isNull()
    accepted = assign_keys(checked.filter(ok), "user_id", staff)
    employee = F.col("user_role") != "Admin"
    accepted = materialize(accepted.withColumn("has_employee", employee).withColumn(
        "hire_date", F.when(employee, F.coalesce("hire_date", "ts"))))
    emp_rows = assign_keys(accepted.filter(F.col("has_employee")), "employee_id",
                           staff.select(F.col("employee.employee_id").alias("employee_id")))
    results = (checked.select("seq", "reason", "user_name", "user_role", "store_id")
               .join(accepted.select("seq", "user_id", "has_employee", "hire_date"), "seq", "left")
               .select("seq", _status(F.col("reason")).alias("status"), "reason", "user_id",
                       "user_name", "user_role", "store_id",
                       F.coalesce("has_employee", F.lit(False)).alias("has_employee"), "hire_date"))
    emp_struct = F.struct(
        F.col("employee_id"), F.col("store_id"), F.col("hire_date"), F.col("employment_type"),
        F.col("shift"), F.col("position"),
        F.coalesce("can_process_returns", F.lit(False)).alias("can_process_returns"),
        F.col("ts").alias("created_at"))
    emp_of = emp_rows.select("seq", emp_struct.alias("employee"))
    users = (accepted.join(emp_of, "seq", "left")
             .select("user_id", "user_name", "user_role", "user_email", "user_phone", "store_id", "ssn",
                     F.lit(True).alias("is_active"), F.col("ts").alias("created_at"),
                     F.col("employee").cast(staff.schema["employee"].dataType).alias("employee")))
    return StaffCreates(results.select(*CREATE_COLUMNS), users,
                        checked.filter(~ok).select("seq", "reason"))


def employee_records(edits: DataFrame) -> DataFrame:
    """What accepted edits leave of each user's employee record.

    ``_removed_at`` is the last edit that removed it. Of the edits that wrote one since, ``_r`` is
    the last, ``_hired`` the last hire date given and ``_first_ts`` the time of the first.
    """
    admin = F.col("user_role") == "Admin"
    removed = edits.filter(admin).groupBy("user_id").agg(F.max("seq").alias("_removed_at"))
    written = (edits.filter(~admin & F.col("store_id").isNotNull()).join(removed, "user_id", "left")
               .filter(F.col("seq") > F.coalesce("_removed_at", F.lit(-NEVER))).groupBy("user_id").agg(
                   F.max(F.struct("seq", "store_id", "employment_type", "shift", "position", "can_process_returns")).alias("_r"),
                   F.max_by("hire_date", F.when(F.col("hire_date").isNotNull(), F.col("seq"))).alias("_hired"),
                   F.min_by("ts", "seq").alias("_first_ts")))
    return removed.join(written, "user_id", "full")


@dataclass
class StaffChanges:
    staff: DataFrame      # the whole new staff table (employee record as a struct)
    rejects: DataFrame    # (seq, reason)


def apply_staff_changes(requests: DataFrame, staff: DataFrame, stores: DataFrame,
                        invoices: DataFrame, ledger: DataFrame,
                        materialize: Materialize = lazy, history: DataFrame | None = None) -> StaffChanges:
    """Creates, edits, toggles and deletes of staff accounts, in seq order.

    Edits overwrite role (required), email and phone (checked), store, SSN
    and the active flag, never the user name, under the Manager own-store
    rule. An edit to a non-Admin with a store writes the employee record, one to Admin removes it,
    any other leaves it; the record follows all edits, not just the last. ``history`` is that
    of ``delete_staff``. Toggles flip the active flag
    left by the last accepted edit. Requests naming a user deleted earlier in
    the call are 'unknown user'.
    """
    deletes = delete_staff(requests.filter(F.col("kind") == "staff_delete"), staff, invoices, ledger, history)
    delete_results = materialize(deletes.results)
    deleted_at = (delete_results.filter(F.col("status") == ACCEPTED)
                  .select("target_id", F.col("seq").alias("_deleted_at")))
    creates = create_staff(requests.filter(F.col("kind") == "staff_create"), staff, stores, materialize,
                           deleted_at.toDF("user_id", "deleted_at"))
    new_users = materialize(creates.users)
    known = staff.select(F.col("user_id").alias("target_id"), F.lit(True).alias("_known"),
                         F.col("store_id").alias("_old_store"))
    gone = F.col("_known").isNull() | (F.col("seq") > F.coalesce("_deleted_at", F.lit(NEVER)))

    a = "account"
    edits = (requests.filter(F.col("kind") == "staff_update")
             .select("seq", "ts", "target_id", "actor_role", F.col("store_id").alias("actor_store_id"),
                     *[blank_to_null(F.col(f"{a}.{c}")).alias(c) for c in
                       ("user_role", "user_email", "user_phone", "ssn", "employment_type", "shift",
                        "position")],
                     F.col(f"{a}.store_id").alias("store_id"), F.col(f"{a}.is_active").alias("is_active"),
                     F.col(f"{a}.hire_date").alias("hire_date"),
                     F.col(f"{a}.can_process_returns").alias("can_process_returns"))
             .join(known, "target_id", "left").join(deleted_at, "target_id", "left")
             .join(stores.select("store_id", F.lit(True).alias("_store")), "store_id", "left"))
    edit_reason = (F.when(gone, F.lit("unknown user"))
                   .when(F.col("user_role").isNull(), F.lit("no role"))
                   .when(F.col("store_id").isNotNull() & F.col("_store").isNull(), F.lit("bad store"))
                   .when(~email_ok(F.col("user_email")) | ~phone_ok(F.col("user_phone")),
                         F.lit("bad contact"))
                   .when((F.col("actor_role") == "Manager")
                         & ~F.col("store_id").eqNullSafe(F.col("actor_store_id")), F.lit("other store")))
    edits = materialize(edits.withColumn("reason", edit_reason))
    fields = ["user_role", "user_email", "user_phone", "store_id", "ssn", "is_active", "hire_date",
              "employment_type", "shift", "position", "can_process_returns"]
    accepted_edits = edits.filter(F.col("reason").isNull()).withColumnRenamed("target_id", "user_id")
    last_edit = accepted_edits.groupBy("user_id").agg(F.max(F.struct("seq", "ts", *fields)).alias("_e"))
    records = employee_records(accepted_edits)

    toggles = (requests.filter(F.col("kind") == "staff_toggle").select("seq", "target_id", "actor_role")
               .join(known, "target_id", "left").join(deleted_at, "target_id", "left"))
    toggles = materialize(toggles.withColumn("reason", F.when(
        ~F.coalesce(F.col("actor_role").isin("Admin", "Manager"), F.lit(False)), F.lit("not allowed"))
        .when(gone, F.lit("unknown user"))))
    flips = (toggles.filter(F.col("reason").isNull())
             .join(last_edit.select(F.col("user_id").alias("target_id"), F.col("_e.seq").alias("_edit_seq")),
                   "target_id", "left")
             .filter(F.col("_edit_seq").isNull() | (F.col("seq") > F.col("_edit_seq")))
             .groupBy(F.col("target_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_flips")))

    edited = F.col("_e").isNotNull()
    role = F.when(edited, F.col("_e.user_role")).otherwise(F.col("user_role"))
    store = F.when(edited, F.col("_e.store_id")).otherwise(F.col("store_id"))
    active = F.when(edited, F.col("_e.is_active")).otherwise(F.col("is_active"))
    flipped = F.when(F.coalesce(F.col("_flips"), F.lit(0)) % 2 == 1, ~active).otherwise(active)
    emp_type = staff.schema["employee"].dataType
    survivors = (staff.join(deleted_at.select(F.col("target_id").alias("user_id")), "user_id", "left_anti")
                 .join(last_edit, "user_id", "left").join(flips, "user_id", "left").join(records, "user_id", "left")
                 .withColumn("_kept", F.when(F.col("_removed_at").isNull(), F.col("employee"))))
    written = F.struct(
        F.coalesce(F.col("_kept.employee_id"), F.col("_new_employee_id")).alias("employee_id"),
        F.col("_r.store_id").alias("store_id"),
        F.coalesce(F.col("_hired"), F.col("_kept.hire_date"), F.col("_first_ts")).alias("hire_date"),
        F.col("_r.employment_type").alias("employment_type"), F.col("_r.shift").alias("shift"),
        F.col("_r.position").alias("position"),
        F.coalesce(F.col("_r.can_process_returns"), F.lit(False)).alias("can_process_returns"),
        F.coalesce(F.col("_kept.created_at"), F.col("_first_ts")).alias("created_at")).cast(emp_type)
    employee = F.when(F.col("_r").isNotNull(), written).otherwise(F.col("_kept"))
    needs_id = survivors.filter(F.col("_r").isNotNull() & F.col("_kept").isNull()).select("user_id")
    emp_base = staff.select(F.col("employee.employee_id").alias("employee_id")).unionByName(
        new_users.select(F.col("employee.employee_id").alias("employee_id")))
    new_ids = assign_keys(needs_id.withColumn("seq", F.col("user_id")), "_new_employee_id", emp_base,
                          "employee_id").select("user_id", "_new_employee_id")
    table = (survivors.join(new_ids, "user_id", "left")
             .select("user_id", "user_name", role.alias("user_role"),
                     F.when(edited, F.col("_e.user_email")).otherwise(F.col("user_email")).alias("user_email"),
                     F.when(edited, F.col("_e.user_phone")).otherwise(F.col("user_phone")).alias("user_phone"),
                     store.alias("store_id"),
                     F.when(edited, F.col("_e.ssn")).otherwise(F.col("ssn")).alias("ssn"),
                     flipped.alias("is_active"), "created_at", employee.alias("employee")))
    rejects = (creates.rejects
               .unionByName(delete_results.filter(F.col("status") == REJECTED).select("seq", "reason"))
               .unionByName(edits.filter(F.col("reason").isNotNull()).select("seq", "reason"))
               .unionByName(toggles.filter(F.col("reason").isNotNull()).select("seq", "reason")))
    return StaffChanges(table.unionByName(new_users), rejects)
